"""Jobs for named views, restricted views and temporary tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, lit, trim

from tallyard.access import restricted_views
from tallyard.functions.logic import columns_equal
from tallyard.model.spec import Field, TableSpec
from tallyard.model.tables import PARTS, SHIPMENTS, STUDENTS
from tallyard.operators.changes import conform_to_schema, update
from tallyard.operators.joins import skew_join, union_all
from tallyard.operators.ordering import add_row_numbers
from tallyard.sources.catalog import View, create_temp_view, drop_view, publish, staged
from tallyard.sources.dataset import Dataset
from tallyard.sources.warehouse import Warehouse
from tallyard.supply import defaults, project_view
from tallyard.supply.questions import distinct_values

PROJECT_COUNTERS = TableSpec(
    "project_counters",
    (
        Field("jno"),
        Field("id", "bigint", unsigned=True, generated=True),
        Field("cnt", "bigint", unsigned=True, default=0),
    ),
    key="id",
)
COLORED_PARTS = View(
    "colored_parts",
    [PARTS],
    "SELECT pno FROM {part_master} WHERE pno IS NOT NULL GROUP BY pno HAVING min_by(color, row_no) = :color",
)


def project_supply_view(
    spark: SparkSession, data_dir: str, project_name: str = defaults.PROJECT_NAME
) -> DataFrame:
    """Create and return the ``project_supply`` view of all shipments to projects named ``project_name``."""
    drop_view(spark, project_view.PROJECT_SUPPLY.name)
    return project_view.PROJECT_SUPPLY.define(
        Dataset(spark, data_dir), project_name=project_name
    )


def project_view_totals(
    spark: SparkSession, data_dir: str, project_name: str = defaults.PROJECT_NAME
) -> DataFrame:
    """Return the total quantity per part in the project view."""
    return project_view.totals(project_supply_view(spark, data_dir, project_name))


def project_view_supplier(
    spark: SparkSession,
    data_dir: str,
    project_name: str = defaults.PROJECT_NAME,
    supplier: str = defaults.SUPPLIER,
) -> DataFrame:
    """Return one supplier's parts and quantities from the project view."""
    return (
        project_supply_view(spark, data_dir, project_name)
        .filter(columns_equal(sno=supplier))
        .select("pno", "qty")
    )


def project_view_report(
    spark: SparkSession,
    data_dir: str,
    project_name: str = defaults.PROJECT_NAME,
    supplier: str = defaults.SUPPLIER,
) -> DataFrame:
    """Create the project view and return all of its rows, the totals per part, and one supplier's rows."""
    return project_view.query_view_sections(
        project_supply_view(spark, data_dir, project_name), supplier
    )


def view_create(
    spark: SparkSession, data_dir: str, color: str = defaults.RED
) -> DataFrame:
    """Create the ``colored_parts`` view and join it to shipments to sum each project's quantity of that color."""
    data = Dataset(spark, data_dir)
    colored_parts_df = COLORED_PARTS.define(data, color=color)
    return (
        skew_join(data[SHIPMENTS], colored_parts_df, "pno")
        .groupBy("jno")
        .agg(F.sum("qty").alias("total_qty"))
    )


def view_replace(
    spark: SparkSession,
    data_dir: str,
    old_color: str = defaults.RED,
    new_color: str = defaults.BLUE,
) -> DataFrame:
    """Preview a color update on a staged copy of the parts table, using a view that reflects changes to the copy.

    The view shows the parts of the new color before (``defined``) and after (``followed``) the update. It is then
    recreated under the same name to show the parts of all other colors (``replaced``).
    """
    table_name = "recolor_working_copy"
    view_name = "recolor_preview"
    results_by_phase = {}
    with staged(table_name, Dataset(spark, data_dir)[PARTS]) as parts_df:
        drop_view(spark, view_name)
        create_temp_view(
            spark,
            view_name,
            f"SELECT row_no, pno FROM {table_name} WHERE color = :color",
            color=new_color,
        )
        results_by_phase["defined"] = spark.table(view_name)

        create_temp_view(
            spark,
            table_name,
            update(parts_df, {"color": new_color}, columns_equal(color=old_color)),
        )
        results_by_phase["followed"] = spark.table(view_name)

        drop_view(spark, view_name)
        create_temp_view(
            spark,
            view_name,
            f"SELECT row_no, pno FROM {table_name} WHERE color <> :color",
            color=new_color,
        )
        results_by_phase["replaced"] = spark.table(view_name)
        drop_view(spark, view_name)
    return union_all(
        df.select(lit(phase).alias("phase"), "*")
        for phase, df in results_by_phase.items()
    )


def stage_query(
    spark: SparkSession,
    data_dir: str,
    parts: Sequence[str] = (defaults.PART, defaults.OTHER_PART),
) -> DataFrame:
    """Stage a temporary counter table with a generated id per project, and count how many of ``parts`` each uses."""
    shipments_df = Dataset(spark, data_dir)[SHIPMENTS]
    projects_df = add_row_numbers(distinct_values(shipments_df, "jno"), ["jno"], "id")
    used_parts_df = (
        shipments_df.filter(col("pno").isin(*parts))
        .groupBy("jno")
        .agg(collect_set("pno").alias("uses"))
    )
    with staged(
        PROJECT_COUNTERS.name, conform_to_schema(projects_df, PROJECT_COUNTERS)
    ) as staged_df:
        counters_df = staged_df.join(used_parts_df, "jno", "left")
        for part in parts:
            counters_df = update(
                counters_df, {"cnt": col("cnt") + 1}, where=array_contains("uses", part)
            )
        return counters_df.drop("uses")


def view_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return the ``student_address`` view, which exposes only the students' address column."""
    return restricted_views.STUDENT_ADDRESS.define(Dataset(spark, data_dir))


def view_update_through(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trim students' addresses through the updatable address view, and write the updated students table."""
    data = Dataset(spark, data_dir)
    trimmed_address = trim("address")
    view = restricted_views.define_student_address(data)
    students_df = view.update(
        {"address": trimmed_address}, where=col("address") != trimmed_address
    )
    return publish(Warehouse(spark, out_dir), STUDENTS, students_df, follows=data)


def view_delete_through(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    city: str = defaults.TIANJIN,
) -> DataFrame:
    """Delete students whose address starts with ``city`` through the address view, and write the remaining rows."""
    data = Dataset(spark, data_dir)
    students_df = restricted_views.define_student_address(data).delete(
        col("address").startswith(city)
    )
    return publish(Warehouse(spark, out_dir), STUDENTS, students_df, follows=data)


def view_own_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``employee_own`` view, which maps each user to the employee records matching their name."""
    return restricted_views.EMPLOYEE_OWN.define(Dataset(spark, data_dir))


def view_aggregate_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``job_salary`` view, which exposes salary statistics per job but no individual employee rows."""
    return restricted_views.JOB_SALARY.define(Dataset(spark, data_dir))


def department_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``department_salary`` view: average, maximum and minimum salary per department with employees."""
    return restricted_views.DEPARTMENT_SALARY.define(Dataset(spark, data_dir))
