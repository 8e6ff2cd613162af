"""Case jobs against plain-Python versions of their rules on generated wide tables.

The generated tables carry odd rows: null countries and years, padded and
differently normalised names, repeated rows, all-null rows and zeros.
"""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from helpers import assert_same_rows, rows, write_tables
from panelkit.plans import cases

MEASURES = ["new_sp_m014", "new_sp_f65", "new_ep_m1524", "newrel_f014", "newrel_m65"]
SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
    + [T.StructField(m, T.LongType()) for m in MEASURES]
)
NAMES = ["C\u00f4te", "Co\u0302te", "C\u00f4te ", "Alpha", "Beta", "Gamma", "Delta", "Eps", None]


def decode(name):
    key = name.replace("newrel", "new_rel").strip()
    parts = key.split("_", 3)
    return parts[1], parts[2][:1], parts[2][1:]


def brute_tidy(data):
    out = []
    for row in data:
        country, year = row[0], row[3]
        if country is None or year is None:
            continue
        for m, v in zip(MEASURES, row[4:]):
            if v is not None:
                out.append((country, year, v, *decode(m)))
    return out


def brute_top(data, k=4):
    tidy = brute_tidy(data)
    totals, groups = {}, {}
    for country, year, v, _, sex, _ in tidy:
        totals[country] = totals.get(country, 0) + v
        groups[(country, year, sex)] = groups.get((country, year, sex), 0) + v
    top = sorted(totals, key=lambda c: (-totals[c], c.encode("utf-8")))[:k]
    return [(c, y, s, v, totals[c]) for (c, y, s), v in groups.items() if c in top]


rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(NAMES),
        st.integers(1990, 1996) | st.none(),
        *[st.none() | st.integers(0, 50) for _ in MEASURES],
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows_strategy, st.randoms(use_true_random=False))
def test_tidy_and_top_groups_match_brute_force(spark, tmp_path_factory, generated, rnd):
    data = [(c, "x", "XXX", y, *ms) for c, y, *ms in generated]
    data += [data[i] for i in range(len(data)) if rnd.random() < 0.3]  # repeated rows
    folder = str(tmp_path_factory.mktemp("run"))
    write_tables(spark, folder, {"case_wide": spark.createDataFrame(data, SCHEMA).repartition(3)})
    assert_same_rows(rows(cases.tidy_cases(spark, folder)), brute_tidy(data))
    assert_same_rows(rows(cases.top_group_breakdown(spark, folder)), brute_top(data))
    totals = {r[0]: (r[1], r[2]) for r in rows(cases.country_case_totals(spark, folder))}
    expected = {}
    for country, _, v, *_ in brute_tidy(data):
        n, c = expected.get(country, (0, 0))
        expected[country] = (n + v, c + 1)
    assert totals == expected


def test_rolling_and_yoy_against_brute_force(spark, scratch):
    rnd = random.Random(11)
    data = []
    for country in ["Alpha", "Beta", "Gamma"]:
        for year in sorted(rnd.sample(range(1990, 2005), 8)):
            data.append((country, "x", "XXX", year, *[rnd.choice([None, rnd.randint(0, 40)]) for _ in MEASURES]))
    write_tables(spark, scratch, {"case_wide": spark.createDataFrame(data, SCHEMA)})
    yearly = {}
    for c, y, v, *_ in brute_tidy(data):
        yearly[(c, y)] = yearly.get((c, y), 0) + v
    yoy = {(r[0], r[1]): r[3] for r in rows(cases.case_yoy_change(spark, scratch))}
    assert yoy == {(c, y): yearly.get((c, y - 1)) for c, y in yearly}
    roll = {(r[0], r[1]): (r[3], r[4]) for r in rows(cases.case_rolling_mean_3yr(spark, scratch))}
    for (c, y) in yearly:
        window = [yearly[(c, z)] for z in (y - 2, y - 1, y) if (c, z) in yearly]
        assert roll[(c, y)][1] == len(window)
        assert abs(roll[(c, y)][0] - sum(window) / len(window)) < 1e-9
