import codecs
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import make_df
from tests.compare import assert_same_rows
from touchline.sources import schemas
from touchline.sources.files import export_csv
from touchline.sources.tables import read_downloads, read_table


def test_schema_error_lists_missing_and_mistyped_columns(spark, tiny_dir, tmp_path):
    invalid_df = (
        read_table(spark, tiny_dir, "stats_defense")
        .drop("err")
        .withColumn("blocks", col("blocks").withField("sh", lit("3")))
    )
    invalid_df.write.parquet(f"{tmp_path}/stats_defense.parquet")
    with pytest.raises(
        schemas.SchemaError,
        match="stats_defense: blocks.sh is string, not bigint; err is missing",
    ):
        read_table(spark, str(tmp_path), "stats_defense")


def test_only_dataframes_are_accepted():
    with pytest.raises(TypeError, match="must be a DataFrame"):
        schemas.require_columns([], schemas.MATCHES_SCHEMA, "matches")


@pytest.mark.parametrize("file_format", ["json", "orc"])
@pytest.mark.parametrize("name", ["match_stats", "stats_defense"])
def test_tables_round_trip_through_json_and_orc(
    spark, odd_dir, tmp_path, name, file_format
):
    original_df = read_table(spark, odd_dir, name)
    original_df.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").save(
        f"{tmp_path}/{name}.{file_format}", file_format
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), name, file_format).selectExpr(
            "to_json(struct(*)) AS row"
        ),
        original_df.selectExpr("to_json(struct(*)) AS row"),
    )


def test_read_downloads_returns_landed_files_table(spark, tmp_path):
    partition_dir = tmp_path / "league=La Liga" / "season=2025" / "stat_type=passing"
    partition_dir.mkdir(parents=True)
    for encoding in ("utf-8", "latin-1"):
        (partition_dir / f"{encoding}.csv").write_text("Cádiz", encoding=encoding)

    files = schemas.require_columns(
        read_downloads(spark, str(tmp_path)),
        schemas.TABLE_SCHEMAS["landed_files"],
        "downloads",
    )
    expected = [("La Liga", 2025, "passing", payload) for payload in ("Cádiz", None)]
    assert_same_rows(files.drop("file_id", "fetched_at"), expected)


def test_export_csv_writes_bom_and_preserves_text(spark, tmp_path):
    export_csv(
        make_df(spark, "team string, x double", [(' Köln, "FC" ', 1.5)]).coalesce(1),
        f"{tmp_path}/full",
    )
    (part_file,) = Path(tmp_path, "full").glob("*.csv")
    assert (
        part_file.read_bytes()
        == codecs.BOM_UTF8 + 'team,x\n" Köln, ""FC"" ",1.5\n'.encode()
    )
