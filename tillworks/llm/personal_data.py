"""Detect and redact personal data (PII) and the terms that disclose it, using only built-in functions.

Protected entities are detected with regular expressions. A term's *disclosure* score for an entity
is their pointwise mutual information in the corpus, divided by the information content of the
entity (Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and
Sanitization", 2016). A score of 1 means that the term fully identifies the entity, such as a
surname that only ever co-occurs with one address.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.steps import broadcast_if_small, stored, materialize_result
from tillworks.operators.joins import lookup_join, union_by_name

GENERALISE_THRESHOLD = 0.95

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]++"


class _EntityRule(NamedTuple):
    """A regex, a validator for its matches, and a cheap prefilter to skip texts that cannot match."""

    pattern: str
    is_valid: Callable[[Column], Column]
    may_occur: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    reversed_digits = F.split(F.reverse(_extract_digits(match)), "")
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, weight_digit), F.lit(0), lambda a, b: a + b
    )
    return F.length(_extract_digits(match)).between(14, 19) & (luhn_sum % 10 == 0)


# Possessive quantifiers and lookbehinds avoid backtracking and redundant start positions. The
# matches are the same as with plain patterns, but take linear time and no recursion on long runs.
ENTITY_RULES = {
    "email": _EntityRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        lambda text: text.contains("@"),
    ),
    "ip": _EntityRule(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: F.forall(
            F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
        lambda text: text.rlike(r"\.[0-9]"),
    ),
    "card": _EntityRule(
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        lambda text: text.rlike("[0-9]"),
    ),
    "phone": _EntityRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        lambda text: text.contains("+"),
    ),
}


def compute_disclosure_scores(
    documents: DataFrame,
    protected: Sequence[str] = (),
    *,
    min_disclosure: float = 0.0,
    min_documents: int = 2,
    min_contexts: int = 3,
) -> DataFrame:
    """Return each ``term`` that co-occurs with an entity, with its maximum ``disclosure`` score.

    Entities are matches of ``ENTITY_RULES`` and the ``protected`` words. A term is a lower-cased
    run of letters and digits. It co-occurs with an entity in every document that contains both.

    A row with a ``key`` applies only to the text with that hash, which contains the entity, and
    needs no minimum support. A row with a null ``key`` applies to all texts, and requires the term
    and entity to co-occur in at least ``min_documents``. If the term also occurs without the
    entity, they must co-occur in at least ``min_contexts`` contexts, where documents with the same
    terms count as one. This stops a heavily duplicated text from flagging common words elsewhere.

    Terms scoring below ``min_disclosure`` are dropped. Set it to the ``generalise_at`` passed to
    ``sanitise``, so that terms too frequent to reach it are pruned before being joined to entities.

    All rows are counted regardless of id, including duplicates. Null texts are treated as empty.
    """
    texts_df = documents.select(_clean_text().alias("text"))
    meets_threshold = F.col("disclosure") >= min_disclosure

    def compute_scores() -> DataFrame:
        information_content = F.log((texts_df.count() + 1) / F.col("with_entity"))
        # The bound assumes that a term is in all of an entity's documents. Add 1 for rounding error.
        max_doc_freq = (
            F.col("with_entity") * F.exp((1 - min_disclosure) * information_content) + 1
        )
        co_occurrences_df = stored(
            _count_co_occurrences(texts_df, protected, max_doc_freq)
        )
        pairs_df = co_occurrences_df.groupBy(
            "entity", "term", "with_entity", "with_term"
        ).agg(
            F.sum("copies").alias("both"),
            F.countDistinct("context").alias("contexts"),
            F.bool_and("is_inner").alias("is_inner"),
        )
        joint_count = F.col("both")
        context_count = F.col("contexts")
        term_only_count = F.col("with_term") - joint_count
        # Drop terms that never occur outside an entity, since they are just part of it.
        pairs_df = pairs_df.where(~F.col("is_inner") | (term_only_count > 0))

        def compute_disclosure(support: Column) -> Column:
            return (
                1 + F.log(support / (support + term_only_count)) / information_content
            ).alias("disclosure")

        pairs_df = pairs_df.select("*", compute_disclosure(joint_count)).where(
            meets_threshold
        )
        mentions_df = co_occurrences_df.select("key", "entity", "term")
        per_text_scores_df = lookup_join(
            mentions_df, pairs_df, ["entity", "term"], "inner"
        )
        has_min_support = (joint_count >= min_documents) & (
            (term_only_count == 0) | (context_count >= min_contexts)
        )
        global_scores_df = (
            pairs_df.where(has_min_support)
            .select("term", compute_disclosure(context_count))
            .where(meets_threshold)
        )
        return (
            union_by_name(per_text_scores_df, global_scores_df)
            .groupBy("term", "key")
            .agg(F.max("disclosure").alias("disclosure"))
        )

    return materialize_result(documents.sparkSession, compute_scores)


def sanitise(
    documents: DataFrame,
    disclosure_scores: DataFrame,
    protected: Sequence[str] = (),
    generalise_at: float = GENERALISE_THRESHOLD,
    remove_at: float = 1.0,
) -> DataFrame:
    """Add the redacted ``spans`` and the ``sanitised`` text, replacing any columns with those names.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and spans are
    ordered by start and then by kind. An entity is replaced with a placeholder for its kind, such
    as '[EMAIL]'. Depending on its disclosure score, a term is either 'removed', leaving
    '[REMOVED]', or 'generalised' to '[NAME]', '[NUMBER]' or '[WORD]'. An entity nested in an
    earlier span is listed, but gets no placeholder. A term nested in an entity is redacted with it
    and has no span. A row of ``disclosure_scores`` with a ``key`` applies only to its source text.

    Every row is kept and processed by its full text, regardless of id. A null text has no spans
    and stays null. Invalid UTF-8 bytes are read as U+FFFD.
    """
    disclosing_df = disclosure_scores.where(F.col("disclosure") >= generalise_at)
    if "key" not in disclosing_df.columns:
        disclosing_df = disclosing_df.withColumn("key", F.lit(None).cast("bigint"))
    global_scores_df = disclosing_df.where(F.col("key").isNull()).drop("key")
    global_scores_df = broadcast_if_small(global_scores_df, F.octet_length("term") + 64)
    texts_df = documents.select(F.struct("*").alias("row"), _clean_text().alias("text"))
    texts_df = texts_df.withColumn("key", F.xxhash64("text"))
    terms_df = texts_df.select("key", F.explode(_distinct_terms()).alias("term"))
    map_entry = F.struct("term", (F.col("disclosure") >= remove_at).alias("is_removed"))
    term_maps_df = stored(
        union_by_name(
            lookup_join(terms_df, global_scores_df, "term", "inner"),
            disclosing_df.where(F.col("key").isNotNull()),
        )
        .groupBy("key", "term")
        .agg(F.max("disclosure").alias("disclosure"))
        .groupBy("key")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("revealing"))
    )
    term_maps_df = broadcast_if_small(
        term_maps_df, F.octet_length(F.to_json("revealing")) + 64
    )

    text = F.col("text")
    match_arrays = _find_entities(text, protected), _find_disclosing_terms(
        text, F.col("revealing")
    )
    sort_fields = "start", "rank", "end", "kind", "mark"
    spans = F.sort_array(
        F.concat(
            *(_select_span_fields(matches, *sort_fields) for matches in match_arrays)
        )
    )
    annotated_df = lookup_join(texts_df, term_maps_df, "key").withColumn(
        "spans", _evaluate_once(spans, _drop_nested_term_spans)
    )
    sanitised = F.when(
        F.col("row.text").isNotNull(), _redact_spans(text, F.col("spans"))
    )
    return annotated_df.withColumn("sanitised", sanitised).select(
        *(
            F.col("row")[name].alias(name)
            for name in documents.drop("spans", "sanitised").columns
        ),
        _select_span_fields(F.col("spans"), "kind", "start", "end").alias("spans"),
        "sanitised",
    )


def _clean_text() -> Column:
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def _distinct_terms(text: Column | str = "text") -> Column:
    return F.array_distinct(F.split(F.lower(text), _TERM_SEPARATOR_PATTERN))


def _entity_only_terms(text: Column, entities: Column) -> Column:
    """Return the terms that occur only inside the text's entities."""
    blank_spans = F.transform(
        entities, lambda match: match.withField("mark", F.lit(" "))
    )
    masked_text = _redact_spans(
        text, F.sort_array(_select_span_fields(blank_spans, "start", "end", "mark"))
    )
    entity_terms = _distinct_terms(F.array_join(entities["value"], " "))
    return F.array_except(entity_terms, _distinct_terms(masked_text))


def _count_co_occurrences(
    texts_df: DataFrame, protected: Sequence[str], max_doc_freq: Column
) -> DataFrame:
    """Return each distinct text's ``entity`` and ``term`` pairs, with its ``copies`` and ``context``.

    ``with_entity`` and ``with_term`` are document frequencies, and ``max_doc_freq`` is an upper
    bound on ``with_term`` derived from ``with_entity``. Entities that occur in exactly the same
    texts have identical scores, so they are deduplicated to one representative. A long list of
    addresses found nowhere else is therefore joined to its terms only once.
    """
    entity_matches = _find_entities(F.col("text"), protected)
    entity_hashes = F.array_distinct(
        F.transform("found", lambda m: F.xxhash64(F.lower(m["value"])))
    )
    entity_texts_df = stored(
        texts_df.where(F.size(entity_matches) > 0)
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "key": F.xxhash64("text"),
                "found": entity_matches,
                "terms": _distinct_terms(),
            }
        )
        .withColumns(
            {
                "entities": entity_hashes,
                "inner": _entity_only_terms(F.col("text"), F.col("found")),
            }
        )
        .drop("text", "found")
    )
    mentions_df = entity_texts_df.select(
        "key", "copies", F.explode("entities").alias("entity")
    )
    text_set_digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "key")) for seed in (0, 1))
    )
    representatives_df = (
        mentions_df.groupBy("entity")
        .agg(text_set_digest.alias("family"), F.sum("copies").alias("with_entity"))
        .groupBy("family", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("family")
    )
    entities_df = lookup_join(
        mentions_df.drop("copies"), representatives_df, "entity", "inner"
    )

    bounds_df = entities_df.groupBy("key").agg(F.max(max_doc_freq).alias("bound"))
    terms_by_is_inner = F.create_map(
        *(F.lit(True), F.array_intersect("terms", "inner")),
        *(F.lit(False), F.array_except("terms", "inner")),
    )
    passthrough_cols = "key", "copies", "context", "bound"
    terms_df = (
        lookup_join(entity_texts_df, bounds_df, "key", "inner")
        .withColumn("context", F.xxhash64(F.sort_array("terms")))
        .select(
            *passthrough_cols, F.explode(terms_by_is_inner).alias("is_inner", "terms")
        )
        .select(*passthrough_cols, "is_inner", F.explode("terms").alias("term"))
        .where(F.col("term") != "")
    )
    doc_freqs_df = (
        texts_df.select(F.explode(_distinct_terms()).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    rare_terms_df = lookup_join(terms_df, doc_freqs_df, "term", "inner").where(
        F.col("with_term") <= F.col("bound")
    )
    pairs_df = lookup_join(rare_terms_df.drop("bound"), entities_df, "key", "inner")
    return pairs_df.where(F.col("with_term") <= max_doc_freq)


def _find_entities(text: Column, protected: Sequence[str]) -> Column:
    """Return all valid entity matches, labelled with ``kind``, ``rank`` and a ``mark`` placeholder."""
    rules = dict(ENTITY_RULES)
    if escaped_words := [
        "".join(rf"\x{{{ord(c):x}}}" for c in word) for word in protected if word
    ]:
        pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(escaped_words)})(?![\p{{L}}\p{{N}}])"
        rules["protected"] = _EntityRule(
            pattern, lambda _: F.lit(True), lambda _: F.lit(True)
        )

    def apply_rule(rank: int, kind: str) -> Column:
        pattern, is_valid, may_occur = rules[kind]
        matches = _find_matches(F.when(may_occur(text), text).otherwise(""), pattern)
        valid_matches = F.filter(matches, lambda match: is_valid(match["value"]))
        return F.transform(
            valid_matches, lambda m: _label_match(m, rank, kind, f"[{kind.upper()}]")
        )

    return F.concat(*(apply_rule(rank, kind) for rank, kind in enumerate(rules)))


def _find_disclosing_terms(text: Column, term_map: Column) -> Column:
    """Return labelled matches of the terms in ``term_map``, which maps each term to a removal flag."""

    def is_removed(match: Column) -> Column:
        return F.try_element_at(term_map, F.lower(match["value"]))

    def label_term(match: Column) -> Column:
        placeholder = (
            F.when(is_removed(match), "[REMOVED]")
            .when(match["value"].rlike(r"^\p{Lu}"), "[NAME]")
            .when(match["value"].rlike(r"\p{N}"), "[NUMBER]")
            .otherwise("[WORD]")
        )
        kind = F.when(is_removed(match), "removed").otherwise("generalised")
        return _label_match(match, len(ENTITY_RULES) + 1, kind, placeholder)

    terms = _find_matches(
        F.when(term_map.isNotNull(), text).otherwise(""), _TERM_PATTERN
    )
    return F.transform(
        F.filter(terms, lambda match: is_removed(match).isNotNull()), label_term
    )


def _drop_nested_term_spans(spans: Column) -> Column:
    """Drop term spans that are fully contained in an entity span. ``spans`` must be sorted."""

    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            is_term = span["kind"].isin("removed", "generalised")
            return ~is_term | (span["end"] > F.zeroifnull(F.get(max_ends, index - 1)))

        return F.filter(spans, should_keep)

    return _evaluate_once(
        _prefix_scan(spans["end"], lambda a, b: F.greatest(a, b)), filter_spans
    )


def _label_match(
    match: Column, rank: int, kind: Column | str, placeholder: Column | str
) -> Column:
    for name, value in {"rank": rank, "kind": kind, "mark": placeholder}.items():
        match = match.withField(name, F.lit(value))
    return match


def _select_span_fields(spans: Column, *field_names: str) -> Column:
    return F.transform(
        spans, lambda span: F.struct(*(span[name].alias(name) for name in field_names))
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``value``, ``start`` and ``end`` of each regex match."""

    def add_offsets(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_match(ends: Column, value: Column, index: Column) -> Column:
            return F.struct(
                value.alias("value"),
                (ends[index] - F.length(value)).alias("start"),
                ends[index].alias("end"),
            )

        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        ends = _prefix_scan(segment_lengths, lambda a, b: a + b)
        return _evaluate_once(
            ends, lambda ends: F.transform(values, lambda v, i: build_match(ends, v, i))
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern)
    return _evaluate_once(
        F.struct(values.alias("values"), gaps.alias("gaps")), add_offsets
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span of the text with its ``mark`` placeholder. ``spans`` must be sorted."""

    def build_redacted_text(precomputed: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            code_units = F.substring(
                precomputed["units"], 4 * start + 1, 4 * (end - start)
            )
            # Prepend a byte order mark (BOM) so that a leading U+FEFF is not consumed as one.
            return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), code_units), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(precomputed["reached"], index - 1), F.lit(0))
            return F.when(
                span["end"] > prev_end,
                F.concat(slice_text(prev_end, span["start"]), span["mark"]),
            )

        suffix = slice_text(F.array_max(precomputed["reached"]), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    # A fixed-width encoding allows slicing by offset without scanning from the start of the text.
    code_units = F.encode(text, "UTF-32").alias("units")
    max_ends = _prefix_scan(spans["end"], lambda a, b: F.greatest(a, b)).alias(
        "reached"
    )
    return F.when(
        F.size(spans) > 0,
        _evaluate_once(F.struct(code_units, max_ends), build_redacted_text),
    ).otherwise(text)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an array's running sums or maxima, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def scan(numbers: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
        return F.aggregate(powers, numbers, scan_step)

    return _evaluate_once(numbers, scan)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so that ``func`` does not recompute it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
