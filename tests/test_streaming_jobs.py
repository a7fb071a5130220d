"""Streaming jobs on small landing folders the tests write themselves (made-up rows)."""

import os
import time
from datetime import datetime

from larder.schemas import PRICE_SCHEMA
from larder.streaming import feed_stream


def _land_prices(spark, folder, name, rows):
    spark.createDataFrame(rows, PRICE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))
    time.sleep(1.1)  # distinct modification times keep the files in landing order


# Made-up feed files: one good beef recipe, one broken line, one blank line.
BEEF = (
    '{"name": "Stew", "ingredients": "1 lb beef", "url": "u1", "image": "i", '
    '"cookTime": "PT1H", "recipeYield": "4", "datePublished": "", "prepTime": "PT10M", '
    '"description": "d"}'
)


def _land_file(root, delivery, name, lines, mtime):
    path = os.path.join(root, delivery, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    os.utime(path, (mtime, mtime))


def test_recipe_stream_loads_each_file_once(spark, tmp_path):
    land = str(tmp_path / "land")
    names = ("stream_recipes_case", "stream_rejects_case", "stream_files_case")
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS {n}")
    feed_stream.create_stream_tables(spark, *names, str(tmp_path / "tables"))
    _land_file(land, "d1", "feed/2024/01/01/a.jsonl", [BEEF, '{"name":', "  "], 1_700_000_000)
    _land_file(land, "d1", "feed/2024/01/01/b.jsonl", [BEEF.replace("u1", "u2")], 1_700_000_100)
    run = datetime(2024, 1, 1)
    feed_stream.start_recipe_stream(spark, land, *names, str(tmp_path / "ck"), run).awaitTermination()
    # The same file arrives again later, and a new file lands after a restart.
    _land_file(land, "d2", "feed/2024/01/01/a.jsonl", [BEEF, '{"name":', "  "], 1_700_100_000)
    _land_file(land, "d2", "feed/2024/01/02/c.jsonl", [BEEF.replace("u1", "u3")], 1_700_100_100)
    feed_stream.start_recipe_stream(spark, land, *names, str(tmp_path / "ck"), run).awaitTermination()
    for n in names:
        spark.catalog.refreshTable(n)
    urls = sorted(r.url for r in spark.table(names[0]).collect())
    assert urls == ["u1", "u2", "u3"]
    rejects = spark.table(names[1]).collect()
    assert [(r.file_name, r.reason) for r in rejects] == [("feed/2024/01/01/a.jsonl", "malformed_json")]
    row = spark.table(names[0]).filter("url = 'u1'").first()
    assert (row.difficulty, row.preparation_time, row.cooking_time) == ("HARD", 600, 3600)


def test_recipe_stream_knows_files_that_spark_wrote(spark, tmp_path):
    land = str(tmp_path / "land")
    names = ("stream_recipes_two", "stream_rejects_two", "stream_files_two")
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS {n}")
    feed_stream.create_stream_tables(spark, *names, str(tmp_path / "tables"))
    for delivery in ("d1", "d2"):
        rows = spark.createDataFrame([("feed/2024 a.jsonl", BEEF), ("feed/2024 a.jsonl", "{'name': 'single quotes'}")], "file_name string, line string")
        rows.coalesce(1).write.partitionBy("file_name").text(f"{land}/{delivery}")
        feed_stream.start_recipe_stream(spark, land, *names, str(tmp_path / "ck"), datetime(2024, 1, 1)).awaitTermination()
    for n in names:
        spark.catalog.refreshTable(n)
    assert [r.url for r in spark.table(names[0]).collect()] == ["u1"]
    assert [(r.file_name, r.reason) for r in spark.table(names[1]).collect()] == [("feed/2024 a.jsonl", "malformed_json")]


def test_recipe_stream_takes_first_delivery_within_one_batch(spark, tmp_path):
    land = str(tmp_path / "land")
    names = ("stream_recipes_one", "stream_rejects_one", "stream_files_one")
    for n in names:
        spark.sql(f"DROP TABLE IF EXISTS {n}")
    feed_stream.create_stream_tables(spark, *names, str(tmp_path / "tables"))
    # Both deliveries land before the stream starts; the later one differs (made-up edit).
    _land_file(land, "d1", "feed/x.jsonl", [BEEF], 1_700_000_000)
    _land_file(land, "d2", "feed/x.jsonl", [BEEF.replace('"Stew"', '"Stew v2"')], 1_700_000_500)
    feed_stream.start_recipe_stream(
        spark, land, *names, str(tmp_path / "ck"), datetime(2024, 1, 1), max_files_per_trigger=10
    ).awaitTermination()
    spark.catalog.refreshTable(names[0])
    assert [r.name for r in spark.table(names[0]).collect()] == ["Stew"]
