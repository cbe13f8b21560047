"""Detect benchmark items in a corpus, even where their numbers, names and units were changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrove.llm.documents import document_key, pack_rows
from termgrove.llm.templates import (
    BY_SENTENCE,
    FOLDED,
    READINGS,
    UNIT,
    split_into_chunks,
    explode_template_variants,
)
from termgrove.operators.sieve import prefilter_by_hash, split_possible_matches
from termgrove.sources.scratch import Checkpoint, save, checkpoint_all

_CELL_ARRAY_TYPE = "array<struct<kind: string, word: string>>"
# A wide window contains one of the shorter n-grams (cores) that start at every fourth word, so prefilter on those.
_STRIDE_SQL = "if(width >= 8, 4, 1)"
_CORE_HASH_SQL = (
    f"xxhash64(reading, slice(template, anchor, width - {_STRIDE_SQL} + 1))"
)
# Texts are searched in sections with this many window start positions each. Must be a multiple of the stride.
_SECTION_WORDS = 256
# Tokens use many times the memory of the raw text, so texts above this size are chunked and spread across tasks.
_LONG_TEXT_BYTES = 1 << 20
_PIECE_CHARACTERS = 1 << 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    min_plain_words: int = 5,
    min_consistency: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, a ``contaminated`` flag and its best benchmark match.

    ``benchmark`` has the columns ``item_id`` and ``text``. Both inputs are converted to templates, once with name
    placeholders and once case-folded, and compared in sliding windows of ``window_words`` words. A window is extended
    until it contains ``min_plain_words`` plain (non-placeholder) words, so a run of page numbers matches nothing. An
    item that is shorter than a window or has too few plain words must match in full. An item with fewer than
    ``min_plain_words`` words in total must also appear as a standalone sentence, quotation or line.

    A document is contaminated if a matching window has the item's original placeholder values. Substituted values must
    map one-to-one: a name repeated in the item must be repeated in the document, and two names must not map to one.
    Across all windows aligned with the item, the number of distinct values on each side must be at least
    ``min_consistency`` times the number of distinct value pairs. An item with too few plain words can match with
    substituted values only if it has at least one, and its unchanged units cover the shortfall. Every item is checked,
    so adding one never makes a contaminated document clean. Items with the same template and the same pattern of
    repeated values are checked together.

    The match is described by ``item_id``, ``matched_windows`` and ``reparameterised``, which are null, 0 and null for a
    clean document. A window shared verbatim by several items is attributed to the smallest id. Ties are broken in
    favour of unchanged matches, then the smallest id. Null and empty texts match nothing on either side, and long
    texts are not truncated. Ids may be null or duplicated, duplicate rows are preserved, other columns are ignored,
    and either table may be empty.
    """
    key = document_key(id_column, text_column)
    matches = _find_best_matches(
        documents,
        benchmark,
        key,
        text_column,
        window_words,
        min_plain_words,
        min_consistency,
    )
    return (
        documents.select(key)
        .join(matches.lookup, "key", "left")
        .select(
            F.col("key.id").alias(id_column),
            F.isnotnull("matched_windows").alias("contaminated"),
            "item_id",
            F.expr("coalesce(matched_windows, 0) AS matched_windows"),
            "reparameterised",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    min_plain_words: int = 5,
    min_consistency: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    key = document_key(id_column, text_column)
    matches = _find_best_matches(
        documents,
        benchmark,
        key,
        text_column,
        window_words,
        min_plain_words,
        min_consistency,
    )
    clean, candidates = split_possible_matches(pack_rows(documents, key), matches)
    return clean.unionByName(
        candidates.join(matches.lookup, "key", "left_anti")
    ).select("row.*")


def _find_best_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    key: Column,
    text_column: str,
    window_words: int,
    min_plain_words: int,
    min_consistency: float,
) -> Checkpoint:
    """Return the best benchmark match for each contaminated document."""
    if not 1 <= min_plain_words <= window_words:
        raise ValueError("min_plain_words must lie between 1 and window_words")
    items = _build_benchmark_windows(benchmark, window_words, min_plain_words)
    candidates = _prefilter_windows(
        documents.select(key, F.col(text_column).alias("text")), items, min_plain_words
    )

    # One verbatim match is enough to flag a document, so a phrase shared by all items joins to only one of them.
    first_item = F.expr(
        "min(struct(isnull(item_id), item_id, family, start, slots)) AS item"
    )
    by_wording, by_shape = checkpoint_all(
        items.rows.groupBy("wording").agg(first_item),
        items.rows.dropna(subset="shape")
        .groupBy("shape", "family", "start")
        .agg(first_item)
        .select("shape", "item"),
    )
    joined = candidates.join(by_wording.lookup, "wording", "left").withColumn(
        "verbatim", F.isnotnull("item")
    )
    template_matches = (
        joined.filter("NOT verbatim").drop("item").join(by_shape.lookup, "shape")
    )
    matches = joined.filter("verbatim").unionByName(template_matches)

    # The number of windows in an alignment is bounded by the item's word count.
    value_pairs = F.expr(
        "zip_with(item.slots, slots, (asked, found) -> struct(asked, found))"
    )
    alignments = matches.groupBy(
        "key", "item.item_id", "item.family", F.expr("start - item.start")
    ).agg(
        F.count("*").alias("windows"),
        F.count_if("verbatim").alias("unchanged"),
        F.array_distinct(F.flatten(F.collect_set(value_pairs))).alias("pairs"),
    )
    num_distinct = F.expr(
        "least(size(array_distinct(pairs.asked)), size(array_distinct(pairs.found)))"
    )
    confirmed = alignments.filter(
        (F.col("unchanged") > 0) | (num_distinct >= min_consistency * F.size("pairs"))
    )
    best = F.expr(
        "min(struct(-windows AS rank, unchanged < windows AS changed, item_id)) AS best"
    )
    best_matches = confirmed.groupBy("key").agg(best)
    return save(
        best_matches.selectExpr(
            "key",
            "best.item_id",
            "-best.rank AS matched_windows",
            "best.changed AS reparameterised",
        )
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, min_plain_words: int
) -> Checkpoint:
    """Build windows for each item's template variants. ``family`` hashes the full template and its value pattern."""
    items = benchmark.select("item_id", "text", F.col("text").alias("given"))
    case_folded = explode_template_variants(items, by_sentence=False).filter(
        F.col("reading") == FOLDED
    )
    items = case_folded.selectExpr(
        "item_id", "given AS text", f"size(words) < {min_plain_words} AS stands_alone"
    )
    texts = explode_template_variants(items).filter(
        f"stands_alone = (reading = {BY_SENTENCE})"
    )
    texts = texts.withColumn(
        "slots",
        _extract_slots(F.expr("arrays_zip(template, words)").cast(_CELL_ARRAY_TYPE)),
    )
    value_pattern = F.expr("transform(slots, slot -> array_position(slots, slot))")
    needs_full_match = F.size("template") - F.size("slots") < min_plain_words
    texts = texts.withColumns(
        {
            "family": F.xxhash64("reading", "template", value_pattern),
            "width": F.least(F.size("template"), F.lit(window_words)),
            "whole": F.when(needs_full_match, F.size("template")),
        }
    )
    windows = _explode_windows(
        texts.drop("slots").filter("width > 0"),
        "1",
        "if(whole IS NULL, size(template), 1)",
    )
    core_hashes = F.expr(
        f"transform(sequence(start, start + {_STRIDE_SQL} - 1), anchor -> {_CORE_HASH_SQL})"
    )
    spans_sql = f"array(coalesce(whole, {_extended_span_sql(min_plain_words, 'size(template)')}))"
    passthrough_columns = ("item_id", "family", "reading", "width", "whole", "cores")
    return save(
        _with_slots(
            windows.withColumn("cores", core_hashes),
            spans_sql,
            min_plain_words,
            *passthrough_columns,
        ),
        widths=F.collect_set(F.struct("reading", "width")),
        wholes=F.collect_set("whole"),
        longest=F.expr("coalesce(max(span), 1)"),
    )


def _prefilter_windows(
    texts: DataFrame, items: Checkpoint, min_plain_words: int
) -> DataFrame:
    """Return the windows of ``texts`` that may match a benchmark item. The rest are filtered out map-side."""
    widths = [
        sorted(
            width
            for item_variant, width in items.metrics["widths"]
            if item_variant == variant
        )
        for variant in READINGS
    ]
    widths_by_variant = F.array(
        *(F.lit(variant_widths).cast("array<int>") for variant_widths in widths)
    )
    sections = _split_into_sections(
        texts, bool(widths[BY_SENTENCE]), items.metrics["longest"]
    )
    last_anchor = f"least(size(template) - width + {_STRIDE_SQL}, {_SECTION_WORDS})"
    anchors = F.expr(
        f"explode_outer(sequence({_STRIDE_SQL}, {last_anchor}, {_STRIDE_SQL}))"
    )
    # Whole-stage codegen buffers all output for an input row. The lambda breaks codegen, so that row is one section.
    valid_widths = F.filter(
        widths_by_variant[F.col("reading")], lambda width: width <= F.size("template")
    )
    cores = sections.withColumn("width", F.explode(valid_widths)).withColumn(
        "anchor", anchors
    )
    cores = prefilter_by_hash(
        cores.withColumn("core", F.expr(_CORE_HASH_SQL)),
        items.rows.selectExpr("explode(cores) core"),
        F.col("core"),
    )
    windows = prefilter_by_hash(
        _explode_windows(cores, f"anchor - {_STRIDE_SQL} + 1", "anchor"),
        items.rows,
        F.col("window"),
    )
    extended_span = _extended_span_sql(min_plain_words, str(items.metrics["longest"]))
    spans_sql = f"array_distinct(array({', '.join([extended_span, *map(str, items.metrics['wholes'])])}))"
    windows = _with_slots(windows, spans_sql, min_plain_words, "key", "skipped")
    # A placeholder-only template matches any numeric table, so prefilter again on the join keys themselves.
    probe = F.explode(F.array("wording", "shape"))
    windows = prefilter_by_hash(
        windows.withColumn("probe", probe),
        items.rows.withColumn("probe", probe),
        F.col("probe"),
    )
    return save(
        windows.selectExpr(
            "key", "skipped + start AS start", "slots", "wording", "shape"
        ).distinct()
    ).rows


def _split_into_sections(
    texts: DataFrame, by_sentence: bool, longest: int
) -> DataFrame:
    """Split each text's template variants into sections, with each section's word offset in ``skipped``.

    A task holds one copy of a row per window found in it, so unsplit texts would need memory quadratic in their
    length. Sections overlap so that a window of up to ``longest`` words fits entirely in the section where it starts.
    """
    is_long = F.octet_length("text") > _LONG_TEXT_BYTES
    short_texts = explode_template_variants(
        texts.filter(~is_long), by_sentence
    ).withColumn("before", F.lit(0))
    parts = _split_at_section_boundaries(
        _tokenize_chunks(texts.filter(is_long), by_sentence), longest
    )
    sorted_parts = F.expr(
        "sort_array(collect_list(struct(piece, words, template))) AS parts"
    )
    merged = parts.groupBy("key", "reading", "skipped").agg(sorted_parts)
    merged = merged.withColumns(
        {name: F.flatten(f"parts.{name}") for name in ("words", "template")}
    )
    return _split_at_section_boundaries(short_texts, longest).unionByName(
        merged.drop("parts")
    )


def _tokenize_chunks(texts: DataFrame, by_sentence: bool) -> DataFrame:
    """Return each chunk's template variants and word offset (``before``). Only word counts are gathered in one task."""
    chunks = save(
        split_into_chunks(texts, _PIECE_CHARACTERS, by_sentence).distinct()
    ).rows
    sizes = explode_template_variants(chunks, by_sentence).selectExpr(
        "key", "piece", "reading", "size(template) AS size"
    )
    running_total = F.sum("size").over(
        Window.partitionBy("key", "reading").orderBy("piece")
    )
    offsets = sizes.withColumn(
        "before", running_total.cast("int") - F.col("size")
    ).groupBy("key", "piece")
    offsets = save(
        offsets.agg(
            F.expr("sort_array(collect_list(struct(reading, before))).before AS before")
        )
    )
    variants = explode_template_variants(
        chunks.join(offsets.lookup, ["key", "piece"]), by_sentence
    )
    return variants.withColumn("before", F.expr("before[reading]"))


def _split_at_section_boundaries(variants: DataFrame, longest: int) -> DataFrame:
    """Split each row into one slice per section it overlaps, using its word offset in the text (``before``)."""
    first_offset = f"int(greatest(before - {longest - 1}, 0) div {_SECTION_WORDS}) * {_SECTION_WORDS}"
    offsets = F.expr(
        f"explode_outer(sequence({first_offset}, before + greatest(size(template) - 1, 0), {_SECTION_WORDS}))"
    )
    bounds = f"greatest(skipped - before, 0) + 1, {_SECTION_WORDS + longest - 1} - greatest(before - skipped, 0)"
    sliced_columns = {
        name: F.expr(f"slice({name}, {bounds})") for name in ("words", "template")
    }
    return (
        variants.withColumn("skipped", offsets)
        .withColumns(sliced_columns)
        .drop("before")
    )


def _explode_windows(texts: DataFrame, first: str, last: str) -> DataFrame:
    """Emit one row per ``start`` from ``first`` to ``last`` at which a window fits, with its hash in ``window``."""
    starts = F.expr(
        f"explode_outer(sequence({first}, least({last}, size(template) - width + 1)))"
    )
    window_hash = F.xxhash64("reading", F.slice("template", "start", "width"))
    return texts.withColumn("start", starts).withColumn("window", window_hash)


def _extended_span_sql(min_plain_words: int, longest: str) -> str:
    """Build SQL for the window length needed to include enough plain words, or null if it exceeds ``longest``."""

    def plain_positions_sql(length: str) -> str:
        positions = f"sequence(1, least({length}, size(template) - start + 1))"
        return f"filter({positions}, place -> NOT startswith(element_at(template, start + place - 1), '<'))"

    extended = f"try_element_at({plain_positions_sql(longest)}, {min_plain_words})"
    return f"if(size({plain_positions_sql('width')}) >= {min_plain_words}, width, {extended})"


def _with_slots(
    windows: DataFrame, spans_sql: str, min_plain_words: int, *passthrough_columns: str
) -> DataFrame:
    """Slice each window to every length in ``spans_sql`` that fits, and add its placeholder values as ``slots``.

    ``wording`` hashes the template with all those values. ``shape`` hashes the template alone, or with its units when
    they are needed to reach ``min_plain_words``, and is null if the window still falls short.
    """
    valid_spans = f"filter({spans_sql}, span -> span BETWEEN width AND size(template) - start + 1)"
    cells = f"CAST(arrays_zip(slice(template, start, span), slice(words, start, span)) AS {_CELL_ARRAY_TYPE})"
    # Slice inside the generator so that downstream operators do not copy the full text for each window.
    generator_sql = f"inline_outer(transform({valid_spans}, span -> named_struct('span', span, 'cells', {cells})))"
    sliced = windows.selectExpr(
        *passthrough_columns, "start", "window", generator_sql
    ).dropna(subset="span")
    span_hash = F.xxhash64("window", "cells.kind")
    num_plain = F.col("span") - F.size("slots")
    units = F.filter("slots", lambda slot: slot.startswith(UNIT))
    has_enough_units = (num_plain > 0) & (num_plain + F.size(units) >= min_plain_words)
    shape = F.when(num_plain >= min_plain_words, span_hash).when(
        has_enough_units, F.xxhash64(span_hash, units)
    )
    with_slots = sliced.withColumn("slots", _extract_slots(F.col("cells")))
    return with_slots.withColumns(
        {"wording": F.xxhash64(span_hash, "slots"), "shape": shape}
    ).drop("cells")


def _extract_slots(cells: Column) -> Column:
    placeholders = F.filter(cells, lambda cell: cell["kind"].startswith("<"))
    return F.transform(placeholders, lambda cell: F.concat(cell["kind"], cell["word"]))
