"""A view of the shipments to projects with a given name, and its three standard queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyard.functions.logic import columns_equal
from tallyard.model.tables import PROJECTS, SHIPMENTS
from tallyard.operators.joins import union_all
from tallyard.sources.catalog import View

# Uses the same join condition as ``skew_join``, so skewed project keys are split and partitions are pruned.
PROJECT_SUPPLY = View(
    "project_supply",
    [SHIPMENTS, PROJECTS],
    """SELECT sno, pno, qty FROM {shipments} SEMI JOIN (
           SELECT jno AS named FROM {projects} GROUP BY jno HAVING min_by(jname, row_no) = :project_name
       ) ON jno <=> named AND jno = named""",
)


def totals(view: DataFrame) -> DataFrame:
    """Return the view's ``total_qty`` per part."""
    return view.groupBy("pno").agg(F.sum("qty").alias("total_qty"))


def query_view_sections(view: DataFrame, supplier: str) -> DataFrame:
    """Union the full view, its totals per part and one supplier's rows, labeled by a ``section`` column."""
    sections = {
        "rows": view,
        "totals": totals(view).toDF("pno", "qty"),
        "supplier": view.filter(columns_equal(sno=supplier)),
    }
    return union_all(
        df.select(lit(section).alias("section"), "*")
        for section, df in sections.items()
    )
