"""Detect benchmark items in documents, whether copied verbatim or re-parameterised with other numbers, names and units.

Items and documents are tokenized, and a *template* replaces each number, name and unit with a typed slot. Sliding
windows (n-grams) over the templates and the lowercase tokens are hashed and joined. Matching windows that align an item
with the same document offset form a *run*. A run is accepted if its slot bindings are consistent, as in a rewritten
question: each value in the item always maps to the same replacement, and distinct names remain distinct.

Only built-in Spark functions are used, so no text is sent to Python workers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    exists,
    explode,
    flatten,
    least,
    lit,
    lower,
    ltrim,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyard.llm.texts import document_key, unused_column_name, sanitize_text
from tallyard.operators.joins import skew_join
from tallyard.sources.scratch import materialize, materialize_with_metrics

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, area, mass, volume, time, speed, currency, etc. Matched only after a number; a plural "s" is allowed.
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft yard
    mile acre hectare mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml l milliliter millilitre liter litre
    cup pint quart gallon ms sec second min minute h hr hour day week month year mph kph knot cent dollar euro yen yuan
    rupee percent degree watt kw volt joule calorie byte kb mb gb tb
""".split()
# Common English sentence starters, which are not treated as names despite being capitalized.
OPENING_WORDS = """
    A After All An And Are As At Before But By Calculate Can Did Do Does During Each Every Find For From Given He Her
    His How If In Is It Its Let No Not Of On Or She Since So Some Suppose That The Their Then There These They This To
    Was We What When Where Which While Who Why With You
""".split()

_KANA_AND_HAN = r"\u3040-\u30FF\u3400-\u9FFF"
_UNIT_SIGN = r"[%°\p{Sc}]"
_WORD = rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{_KANA_AND_HAN}]]]++"
_FIGURE = r"\p{N}++(?:[.,:/]\p{N}++)*+"
_TOKEN = f"{_WORD}|{_FIGURE}|[{_KANA_AND_HAN}]|{_UNIT_SIGN}"
# A lookahead on the first three letters rejects most words without trying every alternative.
_LIKE_A_NUMBER = "".join(
    f"[{''.join(sorted({word[i] for word in NUMBER_WORDS}))}]" for i in range(3)
)
# Each pattern starts at the space before a token and replaces whole tokens, keeping templates aligned with tokens.
_SLOT_RULES = (
    (
        rf" (?:\p{{N}}\S*+|(?i:(?={_LIKE_A_NUMBER})(?:{'|'.join(NUMBER_WORDS)}))(?!\S))",
        f" {NUMBER}",
    ),
    (
        rf" (?:{_UNIT_SIGN}|(?<={NUMBER} )(?i:(?:{'|'.join(UNIT_WORDS)})s?)(?!\S))",
        f" {UNIT}",
    ),
    (rf" (?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(OPENING_WORDS)})(?!\S))\S++", f" {NAME}"),
)

_BROADCAST_BYTES = 64 << 20
_BYTES_PER_TOKEN = 64


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    A document matches if its windows cover at least ``enough_tokens`` of the item's tokens, or a fraction of at least
    ``enough_share``. Items shorter than ``window`` must match in full. Items shorter than ``shortest_item`` are skipped
    because they could match by chance. A run below the ``consistency`` threshold contributes only its verbatim windows.
    A slot-heavy template window (more than half slots) counts only in a run anchored by a selective window, meaning
    one that is verbatim or has fewer slots.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.8
    shortest_item: int = 4
    consistency: float = 0.85


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item.

    ``docs`` requires ``doc_id`` and ``text``, and ``benchmark`` requires ``item_id`` and ``text``; other columns are
    ignored. The result has ``doc_id``, ``item_id``, ``matched_tokens``, ``coverage`` (the fraction of the item matched)
    and ``reparameterised`` (whether any slot value differs). Matching ignores case, whitespace and punctuation. Texts
    are never truncated, null and empty texts match nothing, and duplicate rows count once. Null is a valid id.
    """
    return (
        _match_benchmark_items(docs, benchmark, rules)
        .select("document.doc_id", "*")
        .drop("document")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Summarize :func:`find_leaks` with one output row per row of ``docs``.

    The result has ``doc_id``, ``contaminated``, the sorted ``item_ids``, their maximum ``coverage`` (0 if there are no
    matches) and whether any match is ``reparameterised``.
    """
    per_document = _match_benchmark_items(docs, benchmark, rules).groupBy("document")
    leak_summary = per_document.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    joined = docs.select(document_key().alias("document")).join(
        materialize(leak_summary), "document", "left"
    )
    return joined.select(
        "document.doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the rows of ``docs`` that have no match in :func:`find_leaks`, preserving all columns."""
    key = unused_column_name(docs)
    leaked = materialize(
        _match_benchmark_items(docs, benchmark, rules)
        .select(col("document").alias(key))
        .distinct()
    )
    return docs.join(leaked, document_key() == leaked[key], "anti")


def add_tokens_and_template(rows: DataFrame, *keep_cols: Column) -> DataFrame:
    """Return ``keep_cols``, the lowercase ``tokens`` of each ``text``, and a ``template`` of the same length."""
    raw_tokens = regexp_extract_all(sanitize_text(), lit(_TOKEN), 0)
    tokenized = rows.select(
        *keep_cols, concat_ws(" ", lit(""), raw_tokens).alias("spaced")
    )
    template = col("spaced")
    for pattern, slot in _SLOT_RULES:
        template = regexp_replace(template, pattern, slot)

    def to_tokens(text: Column) -> Column:
        # Uppercasing turns ß into SS, so both forms must be case-folded for an uppercase copy to match.
        folded = replace(lower(text), lit("ß"), lit("ss"))
        return split(ltrim(folded), " ")

    return tokenized.withColumns(
        {"tokens": to_tokens(col("spaced")), "template": to_tokens(template)}
    ).drop("spaced")


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    selective, slot_heavy, widths = _item_windows(benchmark, rules)
    hits = _document_windows(docs, widths, rules).join(selective, "hash")
    if slot_heavy is None:
        runs = _aggregate_match_runs(hits, rules)
    else:
        # Rescan only documents with a hit, and match slot-heavy windows only at the positions aligned with that hit.
        anchors = materialize(
            hits.select("document", "item", _alignment_shift()).distinct()
        )
        candidates = skew_join(anchors, slot_heavy, "item").withColumn(
            "at", col("shift") + col("item_at")
        )
        windows = _document_windows(
            _filter_candidate_documents(docs, anchors), widths, rules
        )
        hits = windows.join(selective, "hash")
        slot_heavy_hits = materialize(
            windows.join(candidates.drop("shift"), ["document", "at", "hash"])
        )
        # Also evaluate each run without its slot-heavy windows, so that binding conflicts there cannot reduce coverage.
        runs = _aggregate_match_runs(hits, rules).union(
            _aggregate_match_runs(hits.unionByName(slot_heavy_hits), rules)
        )

    per_item = runs.groupBy("document", "item")
    match_count = size(array_distinct(flatten(collect_set("covered"))))
    matches = per_item.agg(
        match_count.alias("matched_tokens"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    coverage = col("matched_tokens") / col("item.length")
    leaks = matches.filter(
        (col("matched_tokens") >= rules.enough_tokens)
        | (coverage >= rules.enough_share)
    )
    return leaks.select(
        "document",
        "item.item_id",
        "matched_tokens",
        coverage.alias("coverage"),
        "reparameterised",
    )


def _filter_candidate_documents(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "text", document_key().alias("document"))
    candidate_keys = materialize(anchors.select("document").distinct())
    return materialize(texts.join(candidate_keys, "document", "semi").drop("document"))


def _alignment_shift() -> Column:
    return (col("at") - col("item_at")).alias("shift")


def _document_windows(
    docs: DataFrame, widths: list[int], rules: MatchRules
) -> DataFrame:
    windows = _explode_windows(
        add_tokens_and_template(docs, document_key().alias("document")),
        lit(widths),
        rules.window,
    )
    return windows.select(
        "document", "hash", "at", _slice_window("tokens").alias("found")
    )


def _explode_windows(rows: DataFrame, widths: Column, max_width: int) -> DataFrame:
    """Return one row per sliding window of the tokens and of the template, with ``at``, ``width`` and ``hash``."""
    view = col("view")
    pos = col("at")
    width = col("width")
    rows = rows.withColumn("view", explode(array("tokens", "template"))).withColumn(
        "width", explode(widths)
    )
    # Explode positions rather than slices to keep the hashing in whole-stage codegen and avoid copying arrays.
    rows = rows.withColumn(
        "at", explode(when(size(view) >= width, sequence(lit(0), size(view) - width)))
    )
    return rows.withColumn(
        "hash", xxhash64(*(when(width > i, view[pos + i]) for i in range(max_width)))
    )


def _slice_window(tokens: str) -> Column:
    return F.slice(tokens, col("at") + 1, col("width"))


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _item_windows(
    benchmark: DataFrame, rules: MatchRules
) -> tuple[DataFrame, DataFrame | None, list[int]]:
    """Return the benchmark's selective windows, its slot-heavy windows (or None), and the distinct window widths.

    The selective windows get a broadcast hint only if their measured size is within the broadcast threshold.
    """
    length = size("tokens")
    items = add_tokens_and_template(benchmark, col("item_id")).filter(
        length >= rules.shortest_item
    )
    windows = _explode_windows(
        items, array(least(length, lit(rules.window))), rules.window
    )
    # On its own, a window that is mostly slots would match any numeric table or title.
    annotated = windows.select(
        (
            2 * size(F.filter(_slice_window("view"), _is_placeholder)) > col("width")
        ).alias("heavy"),
        "hash",
        struct(
            "item_id", xxhash64("tokens").alias("text_hash"), length.alias("length")
        ).alias("item"),
        col("at").alias("item_at"),
        _slice_window("tokens").alias("asked"),
        _slice_window("template").alias("kind"),
    )
    row_bytes = 2 * octet_length(concat_ws("", "asked")) + _BYTES_PER_TOKEN * size(
        "asked"
    )
    widths = collect_set(size("asked"))
    is_heavy = col("heavy")
    materialized, metrics = materialize_with_metrics(
        annotated.distinct(),
        size=F.sum(when(~is_heavy, row_bytes)),
        widths=widths,
        heavy=count_if(is_heavy),
    )
    selective = materialized.filter(~is_heavy).drop("heavy")
    slot_heavy = materialized.filter(is_heavy).drop("heavy")
    selective = (
        broadcast(selective)
        if (metrics["size"] or 0) <= _BROADCAST_BYTES
        else selective.hint("merge")
    )
    return (
        selective,
        slot_heavy if metrics["heavy"] else None,
        sorted(metrics["widths"]) or [rules.window],
    )


def _aggregate_match_runs(hits: DataFrame, rules: MatchRules) -> DataFrame:
    """Return the ``covered`` item positions for each run. Aggregation state per run is bounded by the item's length."""
    aligned = hits.select(
        "document",
        "item",
        "item_at",
        _alignment_shift(),
        (col("asked") == col("found")).alias("verbatim"),
        posexplode(arrays_zip("kind", "asked", "found")).alias("step", "token"),
    )
    position = col("item_at") + col("step")
    runs = aligned.groupBy("document", "item", "shift").agg(
        collect_set(position).alias("positions"),
        collect_set(when(col("verbatim"), position)).alias("verbatim"),
        collect_set(when(_is_placeholder(col("token.kind")), position)).alias("slots"),
        collect_set(when(_is_placeholder(col("token.kind")), col("token"))).alias(
            "bindings"
        ),
    )
    is_consistent = _count_binding_conflicts(col("bindings")) <= (
        1 - rules.consistency
    ) * size("slots")
    return runs.select(
        "document",
        "item",
        sort_array(
            when(is_consistent, col("positions")).otherwise(col("verbatim"))
        ).alias("covered"),
        (
            is_consistent & exists("bindings", lambda slot: slot.asked != slot.found)
        ).alias("reparameterised"),
    )


def _count_binding_conflicts(bindings: Column) -> Column:
    """Count the distinct bindings that map a value to an additional replacement, or two names to the same one."""

    def count_duplicates(slots: Column, key_func: Callable[[Column], Column]) -> Column:
        return size(slots) - size(array_distinct(transform(slots, key_func)))

    names = F.filter(bindings, lambda slot: slot.kind == NAME)
    return count_duplicates(bindings, lambda slot: slot.asked) + count_duplicates(
        names, lambda slot: slot.found
    )
