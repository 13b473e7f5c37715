"""Single-pass approximate aggregations over shipments, and predictive models evaluated on a holdout set."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyard.functions.logic import columns_equal, is_true, all_not_null
from tallyard.functions.numbers import fits_unsigned
from tallyard.model.tables import PARTS, SHIPMENTS
from tallyard.operators.joins import skew_join, union_all
from tallyard.session import limit_task_size
from tallyard.sources.dataset import Dataset
from tallyard.sources.scratch import materialize
from tallyard.sources.warehouse import Warehouse
from tallyard.supply.lot_sizes import LotSizeModel
from tallyard.supply.recommendations import PartRecommender

_HLL_BUCKET_BITS = 13  # Standard error of about 1%
_QUANTILE_ACCURACY = 1000  # Rank error of at most 0.1%
_SKETCH_MERGE_PARTITIONS = 256


def approx_supplier_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct projects and parts per supplier.

    HyperLogLog sketches start in sparse mode, so the many low-cardinality suppliers use only a few bytes each and
    get exact counts.
    """

    def approx_distinct(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_estimate(
            hll_sketch_agg(
                when(all_not_null(column), xxhash64(column)), _HLL_BUCKET_BITS
            )
        )

    shipments = Dataset(spark, data_dir)[SHIPMENTS].filter(all_not_null("sno"))
    return shipments.groupBy("sno").agg(
        count("*").alias("shipments"),
        approx_distinct("jno").alias("approx_projects"),
        approx_distinct("pno").alias("approx_parts"),
    )


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of shipment quantity per part."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("qty", list(quantiles.values()), _QUANTILE_ACCURACY)
    shipments = Dataset(spark, data_dir)[SHIPMENTS].filter(all_not_null("pno", "qty"))
    return shipments.groupBy("pno").agg(
        count("*").alias("shipments"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the suppliers, parts and projects that account for ``share`` of all shipments, with estimated counts.

    Every key at or above ``share`` is reported, and none below ``share / 2``. The count error is at most
    ``share / 10`` of all rows. Only fixed-size frequent-item sketches are shuffled, and they are merged in two stages.
    """
    sketch_size = 2 ** math.ceil(
        math.log2(35 / share)
    )  # The error is at most 3.5 / sketch_size of all rows
    unpivoted = Dataset(spark, data_dir)[SHIPMENTS].unpivot(
        [], ["sno", "pno", "jno"], "column_name", "key_value"
    )
    partial_sketches = unpivoted.groupBy(
        "column_name", spark_partition_id() % _SKETCH_MERGE_PARTITIONS
    ).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(key_value, {sketch_size})").alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
    )
    top_items = merged_sketches.select(
        "*", inline(expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})"))
    )
    heavy_hitters = top_items.filter(
        all_not_null("item") & (col("count") >= 0.75 * share * col("rows"))
    )
    return heavy_hitters.select(
        "column_name",
        col("item").alias("key_value"),
        col("count").alias("approx_shipments"),
    )


def predict_quantity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, test_every: int = 5
) -> DataFrame:
    """Predict quantities for shipments with a missing or invalid value (``fill``) and for the holdout set (``test``).

    A shipment is held out if its id is divisible by ``test_every``; all other valid quantities form the training set.
    The ``quantity_model_errors`` table reports the test error of the model and of a mean baseline.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    has_valid_qty = is_true(fits_unsigned(col("qty")))
    is_train = has_valid_qty & (col("id") % test_every != 0)
    model = LotSizeModel.fit(dataset[SHIPMENTS].filter(is_train), dataset.master(PARTS))
    usage = when(has_valid_qty, "test").otherwise("fill").alias("usage")
    predictions = model.predict(dataset[SHIPMENTS].filter(~is_train)).select(
        "id", "qty", usage, "predicted_qty"
    )
    predictions = warehouse.write("predicted_quantities", predictions)
    warehouse.write(
        "quantity_model_errors",
        model.errors(predictions.filter(columns_equal(usage="test"))),
    )
    return predictions


def recommend_parts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    top_n: int = 10,
    test_every: int = 5,
) -> DataFrame:
    """Recommend the ``top_n`` parts that each project is most likely to need next, in rank order.

    A (project, part) pair is held out if the id of its first shipment is divisible by ``test_every``. The
    ``suggestion_hits`` table reports the number of holdout hits for the model and for a popularity baseline.
    """
    warehouse = Warehouse(spark, out_dir)
    pair_keys = ["jno", "pno"]
    shipments = Dataset(spark, data_dir)[SHIPMENTS].filter(all_not_null(*pair_keys))
    # Each shipment fans out into several scoring rows, so use smaller tasks to avoid spilling.
    with limit_task_size(spark, 2 * shipments.count()):
        orders = materialize(
            shipments.groupBy(*pair_keys, "sno").agg(
                count("*").alias("orders"), F.min("id").alias("id")
            )
        )
        first_shipments = orders.groupBy(*pair_keys).agg(F.min("id").alias("id"))
        holdout = materialize(
            first_shipments.filter(col("id") % test_every == 0).select(*pair_keys)
        )
        model = PartRecommender.fit(
            skew_join(orders, holdout, pair_keys, "anti"), top_n
        )
        recommendations = warehouse.write("suggested_parts", model.suggestions())

        metric_inputs = {
            "model_hits": recommendations,
            "popularity_hits": model.popular,
        }
        tagged = union_all(
            df.select(*pair_keys, lit(True).alias(name))
            for name, df in metric_inputs.items()
        )
        hits = skew_join(tagged, holdout, pair_keys, "semi").agg(
            *(count(name).alias(name) for name in metric_inputs)
        )
        warehouse.write("suggestion_hits", hits)

    ranked_parts = sort_array(collect_list(struct("place", "pno")))["pno"]
    per_project = recommendations.groupBy("jno").agg(ranked_parts.alias("suggested"))
    known_parts = model.known.groupBy("jno").agg(count("*").alias("known_parts"))
    return known_parts.join(per_project, "jno", "left").withColumn(
        "suggested", coalesce("suggested", array())
    )
