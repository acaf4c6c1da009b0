"""CSV files that are read in many parts, against Python's csv module."""

import csv
import random

import pytest

from hybridrec.plans import jobs
from hybridrec.sources.csv_files import read_csv
from hybridrec.sources.feed import MissingColumnsError


@pytest.fixture
def small_parts(spark):
    """Parts of a few hundred bytes, so that most records with line breaks cross an edge."""
    names = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_records_that_cross_parts(spark, tmp_path, small_parts):
    # Made-up fields that hold everything quoting has to protect.
    rng = random.Random(3)
    parts = ["plain", " spaced ", "a,b", 'say "so"', "line\nbreak", "\n", "\r\n", "back\\slash", "é中😀", '""', "x" * 700, "\n" * 90]
    rows = [[str(k), "".join(rng.choice(parts) for _ in range(rng.randint(0, 3))), rng.choice(parts)] for k in range(400)]
    (tmp_path / "in").mkdir()
    for name, order, own in (("a", [0, 1, 2], rows[:300]), ("b", [2, 0, 1], rows[300:])):
        with open(tmp_path / "in" / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator="\r\n" if name == "b" else "\n")
            writer.writerows([[row[k] for k in order] for row in [["id", "text", "more"], *own]])
    got = read_csv(spark, str(tmp_path / "in"))
    assert got.count() == len(rows)
    assert sorted(map(tuple, got.select("id", "text", "more").collect())) == sorted((a, b or None, c) for a, b, c in rows)


def test_missing_columns_are_named(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("review_id,user_id,rating\n1,a,5\n", encoding="utf-8")
    with pytest.raises(MissingColumnsError, match="product_id, review_content, product_name, category"):
        jobs.ingest_reviews_csv(spark, str(tmp_path / "feed.csv"), str(tmp_path / "out"))
