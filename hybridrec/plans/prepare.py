"""The preparation job: raw feed to clean rows, split, catalogue and interactions.

Clean rows are stored once in the shared work area and every later step reads
them from there, so the feed's deduplication shuffle runs once per job and
lineage stays short.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hybridrec.operators import catalog as cat
from hybridrec.operators.cleaning import clean_reviews, split_clean_and_rejects
from hybridrec.operators.splitting import distinct_users, split_random, split_stratified, STRATIFY_MIN_USERS
from hybridrec.sources.feed import require_columns
from hybridrec.sources.sinks import stage, write_table


@dataclass
class PreparedData:
    """Clean rows with ``is_test`` plus derived tables (computed on first use)."""

    rows: DataFrame
    stratified: bool
    n_users: int
    rejects: DataFrame | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    @cached_property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col("is_test")).drop("is_test")

    @cached_property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("is_test")).drop("is_test")

    @cached_property
    def catalog(self) -> DataFrame:
        return cat.product_catalog(self.train)

    @cached_property
    def interactions(self) -> DataFrame:
        return cat.interaction_matrix(self.train)

    def split_rows(self) -> DataFrame:
        return self.rows.select("review_id", "user_id", "is_test")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work area and read it back."""
    return stage(df, name)


def split_prepared(clean: DataFrame, rule: str = "auto", fraction: float = 0.2) -> PreparedData:
    """Split stored clean rows by ``rule`` ('auto', 'random' or 'stratified')."""
    n_users = distinct_users(clean)
    if rule == "auto":
        rule = "stratified" if n_users > STRATIFY_MIN_USERS else "random"
    if rule == "stratified":
        rows = split_stratified(clean, fraction)
    elif rule == "random":
        rows = split_random(clean, fraction)
    else:
        raise ValueError(f"unknown split rule: {rule}")
    return PreparedData(store(rows, "split"), rule == "stratified", n_users)


def prepare(feed: DataFrame, rule: str = "auto", with_rejects: bool = False, texts: bool = True) -> PreparedData:
    """Clean, store and split the feed; without ``texts``, review texts are neither read nor stored."""
    require_columns(feed)
    if with_rejects:
        clean, rejects = split_clean_and_rejects(feed)
        prepared = split_prepared(store(clean, "clean"), rule)
        prepared.rejects = rejects
        return prepared
    clean = clean_reviews(feed)
    return split_prepared(store(clean if texts else clean.drop("review_content"), "clean"), rule)


def write_prepared(prepared: PreparedData, out_dir: str) -> dict:
    """Write train, test, product table, interaction table and rejects under ``out_dir``."""
    out = out_dir.rstrip("/")
    tables = {
        "train": write_table(prepared.train, f"{out}/train"),
        "test": write_table(prepared.test, f"{out}/test"),
    }
    train = tables["train"]
    catalog = cat.product_catalog(train)
    products = catalog.join(cat.product_text(train, catalog), "product_id")
    tables["products"] = write_table(products, f"{out}/products")
    tables["interactions"] = write_table(cat.interaction_matrix(train), f"{out}/interactions")
    if prepared.rejects is not None:
        tables["rejects"] = write_table(prepared.rejects, f"{out}/rejects")
    return tables
