"""Load the delivered tables of one data folder into the jobs' input bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.operators import master as M
from lotlens.sources.tables import read_table
from lotlens.workspace import materialize


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def catalogue_inputs(spark: SparkSession, base_dir: str, lot_details: DataFrame | None = None) -> M.CatalogueInputs:
    """Inputs of a master load; ``lot_details`` may be a delivered batch instead of the whole table."""
    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    return M.CatalogueInputs(
        lot_details=lot_details if lot_details is not None else t("lot_details"),
        headers=t("catalogue_headers"), rival_purchases=t("rival_purchases"), rivals=t("rivals"),
        components=t("components"), grades=t("grades"), centres=t("centres"), gardens=t("gardens"),
        garden_aliases=t("garden_aliases"))


def master_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase history built from the whole of the delivered tables (not stored)."""
    return M.build_master(catalogue_inputs(spark, base_dir))


def stored_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """The purchase history built once per job and written to the checkpoint folder,
    so later stages read it instead of re-planning and re-running the build."""
    return materialize(master_frame(spark, base_dir))
