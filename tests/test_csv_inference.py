from caliper.plans.ingest_jobs import infer_csv_tables
from caliper.sources.reports import write_csv
from caliper.sources.tables import SCHEMAS, load


def inferred(spark, tmp_path, header, lines, parts=1):
    (tmp_path / "t.csv").mkdir(exist_ok=True)
    for p in range(parts):
        (tmp_path / "t.csv" / f"part-{p}.csv").write_text("\n".join([header, *lines[p::parts]]) + "\n")
    found = infer_csv_tables(spark, str(tmp_path), ["t"], str(tmp_path / "typed"))
    return {r.column_name: (r.data_type, r.n_missing) for r in found.collect()}


def test_one_decimal_in_the_last_row_makes_a_double(spark, tmp_path):
    lines = [f"{i},{i}" for i in range(3000)] + ["7,0.5"]
    assert inferred(spark, tmp_path, "a,b", lines) == {"a": ("bigint", 0), "b": ("double", 0)}
    assert spark.read.parquet(str(tmp_path / "typed" / "t.parquet")).dtypes == [("a", "bigint"), ("b", "double")]


def test_each_type_and_missing_fields(spark, tmp_path):
    lines = ['9223372036854775807,9223372036854775808,1e3,2026-01-02T03:04:05.123456Z, 1,,"a, ""b""\nc"',
             '-5,1,-Infinity,2026-01-02T03:04:05+01:00,2,NaN,""', 'NaN,"",.5,,3,"",x']
    expected = {"whole": ("bigint", 1), "large": ("double", 1), "decimal": ("double", 0), "at": ("timestamp", 1),
                "spaced": ("string", 0), "none": ("double", 3), "text": ("string", 1)}
    for parts in (1, 3):
        assert inferred(spark, tmp_path, ",".join(expected), lines, parts) == expected


def test_tables_get_back_the_types_they_had(spark, sf0001, tmp_path):
    names = {"int": "bigint", "bigint": "bigint", "double": "double", "timestamp": "timestamp", "string": "string"}
    tables = ["patients", "patients_shifted", "rag_qa"]
    for t in tables:
        write_csv(load(spark, sf0001, t), f"{tmp_path}/{t}.csv")
    found = {(r.table_name, r.column_name): r.data_type for r in infer_csv_tables(spark, str(tmp_path), tables, f"{tmp_path}/typed").collect()}
    assert found == {(t, f.name): names[f.dataType.simpleString()] for t in tables for f in SCHEMAS[t]}
    assert spark.read.parquet(f"{tmp_path}/typed/rag_qa.parquet").count() == load(spark, sf0001, "rag_qa").count()
