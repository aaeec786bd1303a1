import datetime as dt

from caliper.operators.table_digest import additive_digest
from caliper.plans import ingest_jobs
from caliper.sources.tables import TABLES, load

SCHEMA = "id long, text string, value double, at timestamp, vector array<float>"
AT = dt.datetime(2026, 1, 2, 3, 4, 5, 678901)
ROWS = [(1, "a", 0.5, AT, [1.0, 2.0]), (1, "a", 0.5, AT, [1.0, 2.0]), (2, None, float("nan"), None, None), (3, "null", None, AT, [])]


def digest(spark, rows):
    return additive_digest(spark.createDataFrame(rows, SCHEMA))


def test_order_and_partitions_do_not_matter(spark):
    assert digest(spark, ROWS) == digest(spark, ROWS[::-1]) == additive_digest(spark.createDataFrame(ROWS, SCHEMA).repartition(4))


def test_any_change_shows(spark):
    changed = [ROWS[1:], ROWS + ROWS[:1], [(9, *ROWS[0][1:]), *ROWS[1:]], [(1, "A", *ROWS[0][2:]), *ROWS[1:]],
               [(*ROWS[0][:4], [2.0, 1.0]), *ROWS[1:]], [*ROWS[:2], (2, None, None, None, None), ROWS[3]],
               [*ROWS[:3], (3, None, None, AT, [])], [(*ROWS[0][:3], AT.replace(microsecond=678902), [1.0, 2.0]), *ROWS[1:]]]
    assert len({digest(spark, rows)[1] for rows in [ROWS, *changed]}) == len(changed) + 1


def test_parts_add_up_and_empty_is_zero(spark):
    parts = [int(digest(spark, part)[1], 16) for part in (ROWS[:1], ROWS[1:])]
    assert f"{sum(parts) % 2 ** 256:064x}" == digest(spark, ROWS)[1]
    assert digest(spark, []) == (0, "0" * 64)


def test_every_input_table_has_a_digest(spark, sf0001):
    rows = {r.table_name: r.n_rows for r in ingest_jobs.input_table_digests(spark, sf0001).collect()}
    assert rows == {t: load(spark, sf0001, t).count() for t in TABLES}
