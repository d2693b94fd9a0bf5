"""Detect license texts and notices in documents using only built-in Spark functions.

Texts and templates are converted to sequences of two-word shingles, ignoring case and punctuation.
Each sliding window of a text is MinHashed into LSH bands, which are the join keys against template
windows. A collision gives a candidate template and position; the template's containment in that
region is then computed exactly. Only candidate regions are shuffled, never the full texts.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.llm.license_templates import DEFAULT_TEMPLATES, Template
from castgraph.llm.texts import sanitise_text
from castgraph.operators.frames import union_by_name
from castgraph.workspace import stage

SHINGLE_WORDS = 2
WINDOW, STRIDE = 8, 4
MAX_BROADCAST_CHARS = 500_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_containment: float = 0.8,
    miss_probability: float = 0.001,
    max_broadcast_chars: int = MAX_BROADCAST_CHARS,
) -> DataFrame:
    """Return each row's ``doc_id``, its distinct ``licenses`` sorted by name, and their ``matches``.

    A match has a ``start`` and ``length`` in words, a ``license``, and a ``containment``: the
    fraction of the template's distinct shingles found there, at least ``min_containment``. The LSH
    bands are chosen so that a template with that fraction of its shingles in place is missed with
    probability at most ``miss_probability``, at any position. Of matches that mostly overlap, only
    the best is kept, ranked by matched minus missing shingles, with ties going to the earlier
    template.

    Null and empty texts get empty lists. Null and duplicate ids are preserved, and each row gets
    the matches of its own text. Templates are broadcast in batches of ``max_broadcast_chars``, with
    one pass over the texts per batch. Raises ``ValueError`` if there are no templates or a template
    has fewer than two words.
    """
    if not templates or not 0 < min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError("give some templates, and shares between 0 and 1")
    key = F.struct("doc_id", F.xxhash64(sanitise_text()).alias("content")).alias("key")
    texts = docs.select(key, sanitise_text())
    all_matches = union_by_name(
        *(
            _match_templates(texts, template_batch, min_containment, miss_probability)
            for template_batch in _batch_templates(templates, max_broadcast_chars)
        )
    )
    matches_by_text = all_matches.groupBy("key").agg(
        F.sort_array(F.collect_set("match")).alias("all")
    )
    best_matches = matches_by_text.select(
        "key", _suppress_overlapping_matches(F.col("all")).alias("matches")
    )
    matches = F.coalesce("matches", F.array())
    licenses = F.array_sort(F.array_distinct(matches["license"])).alias("licenses")
    joined_df = texts.select("key").join(best_matches, "key", "left")
    return joined_df.select("key.doc_id", licenses, matches.alias("matches"))


def compute_min_overlap(length: int, min_containment: float) -> int:
    """Return the shingle overlap guaranteed between some text window and a matching template window.

    A template of ``length`` shingles is covered by consecutive non-overlapping windows, the first
    starting less than one stride before it. One of them must have at least the average overlap.
    """
    num_windows = math.ceil((length + STRIDE - 1) / WINDOW)
    return math.ceil(math.ceil(min_containment * length - 1e-9) / num_windows)


def compute_num_bands(
    length: int, rows_per_band: int, min_containment: float, miss_probability: float
) -> int:
    """Return the LSH bands needed to miss a minimum-overlap pair with at most ``miss_probability``."""
    overlap = compute_min_overlap(length, min_containment)
    jaccard = overlap / (WINDOW + min(length, WINDOW) - overlap)
    return math.ceil(
        math.log(miss_probability) / math.log1p(-min(jaccard**rows_per_band, 0.99))
    )


def _batch_templates(
    templates: Sequence[Template], max_chars: int
) -> Iterator[dict[int, Template]]:
    batch, batch_chars = {}, 0
    for template_id, template in enumerate(templates):
        if batch and batch_chars + len(template.text) > max_chars:
            yield batch
            batch, batch_chars = {}, 0
        batch[template_id] = template
        batch_chars += len(template.text)
    yield batch


def _match_templates(
    texts: DataFrame,
    template_batch: dict[int, Template],
    min_containment: float,
    miss_probability: float,
) -> DataFrame:
    """Return rows of ``key`` and verified ``match`` for one batch of templates, keyed by id."""
    structs = [
        F.struct(*map(F.lit, (template_id, *template)))
        for template_id, template in template_batch.items()
    ]
    raw_templates = texts.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*structs))
    )
    templates = stage(
        _hash_shingles(raw_templates.toDF("template", "license", "text"))
    ).rows
    lengths = {row[0] for row in templates.select(F.size("shingles")).collect()}
    if 0 in lengths:
        raise ValueError(f"every template needs at least {SHINGLE_WORDS} words")

    # MinHashes are computed in pairs. Templates long enough to still meet the miss probability use
    # each pair as one more selective band; short templates use it as two single-hash bands.
    thresholds = (min_containment, miss_probability)
    num_pairs = math.ceil(
        max(compute_num_bands(length, 1, *thresholds) for length in lengths) / 2
    )
    uses_paired_bands = F.size("shingles").isin(
        [n for n in lengths if compute_num_bands(n, 2, *thresholds) <= num_pairs]
    )
    band_index = (
        _compute_lsh_bands(templates, 1, num_pairs)
        .where(F.col("of_pair") == uses_paired_bands)
        .select("band", "template", F.col("at").alias("template_at"))
    )
    min_overlaps = F.create_map(
        *(F.lit(x) for n in lengths for x in (n, compute_min_overlap(n, thresholds[0])))
    )
    template_lookup = templates.select(
        "template",
        "license",
        F.col("shingles").alias("wording"),
        min_overlaps[F.size("shingles")],
    ).toDF("template", "license", "wording", "least_overlap")

    collisions = _compute_lsh_bands(_hash_shingles(texts), STRIDE, num_pairs).join(
        F.broadcast(band_index), "band"
    )
    regions = _find_candidate_regions(
        collisions.join(F.broadcast(template_lookup), "template")
    )
    return _verify_matches(
        regions.join(F.broadcast(template_lookup), "template"), min_containment
    )


def _hash_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``shingles``, an array of its shingle hashes in order."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    first_words = F.slice(
        "words", 1, F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(0))
    )

    def hash_shingle(word: Column, index: Column) -> Column:
        return F.xxhash64(
            word,
            *(F.get("words", index + offset) for offset in range(1, SHINGLE_WORDS)),
        )

    shingles = F.transform(first_words, hash_shingle)
    return (
        texts.withColumn("words", words)
        .withColumn("shingles", shingles)
        .drop("text", "words")
    )


def _compute_lsh_bands(
    shingled_df: DataFrame, stride: int, num_pairs: int
) -> DataFrame:
    """Return one row per window and ``band``. The window start ``at`` is a multiple of ``stride``."""
    last_start = F.greatest(F.size("shingles") - WINDOW + stride - 1, F.lit(0))
    window_columns = {
        f"member_{offset}": F.coalesce(
            F.get("shingles", F.col("at") + offset), F.get("shingles", "at")
        )
        for offset in range(WINDOW)
    }

    def compute_minhash(seed: Column) -> Column:
        return F.least(
            *(F.xxhash64(F.col(name).bitwiseXOR(seed)) for name in window_columns)
        )

    # explode_outer stops Spark inferring a filter on the sequence, which would shingle texts twice.
    starts = F.explode_outer(F.sequence(F.lit(0), last_start, F.lit(stride)))
    seed = F.col("seed")
    passthrough_columns = [*shingled_df.columns, "at"]
    bands = F.posexplode(F.array(F.xxhash64("one", "other"), "one", "other")).alias(
        "kind", "band"
    )
    return (
        shingled_df.withColumn("at", starts)
        .withColumns(window_columns)
        .withColumn("seed", F.explode(F.lit(list(range(0, 2 * num_pairs, 2)))))
        .withColumns({"one": compute_minhash(seed), "other": compute_minhash(seed + 1)})
        .select(*passthrough_columns, bands)
        .select(*passthrough_columns, "band", (F.col("kind") == 0).alias("of_pair"))
    )


def _find_candidate_regions(collisions: DataFrame) -> DataFrame:
    """Return the distinct text regions that may contain a template, with a margin on both sides.

    An exact overlap check filters out windows that collided only on a common phrase.
    """
    text_window = F.slice("shingles", F.col("at") + 1, WINDOW)
    template_window = F.slice("wording", F.col("template_at") + 1, WINDOW)
    num_duplicates = F.size(template_window) - F.size(F.array_distinct(template_window))
    has_min_overlap = F.size(
        F.array_intersect(text_window, template_window)
    ) + num_duplicates >= F.col("least_overlap")
    margin = F.greatest(F.floor(F.size("wording") / 4), F.lit(STRIDE))
    start = (F.floor((F.col("at") - F.col("template_at")) / margin) - 1) * margin
    start = F.greatest(start, F.lit(0))
    length = F.size("wording") + 3 * margin
    region = F.slice("shingles", (start + 1).cast("int"), length.cast("int"))
    candidates = collisions.where(has_min_overlap).select(
        "key", "template", start, region
    )
    return candidates.toDF("key", "template", "region_start", "region").distinct()


def _verify_matches(regions: DataFrame, min_containment: float) -> DataFrame:
    template_size = F.size(F.array_distinct("wording"))
    num_matched = F.size("places")
    first_position = F.array_min("places")
    shared_shingles = F.array_intersect("wording", "region")
    match = F.struct(
        (F.col("region_start") + first_position - 1).alias("start"),
        (F.array_max("places") - first_position + SHINGLE_WORDS).alias("length"),
        "license",
        (num_matched / template_size).alias("containment"),
        F.struct(
            (2 * num_matched - template_size).alias("evidence"), -F.col("template")
        ).alias("merit"),
    )
    return (
        regions.where(F.size(shared_shingles) / template_size >= min_containment)
        .withColumn(
            "places",
            F.transform(
                shared_shingles, lambda shingle: F.array_position("region", shingle)
            ),
        )
        .select("key", match.alias("match"))
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Remove matches more than half covered by a higher-ranked one, and drop the ``merit`` field."""

    def get_end(match: Column) -> Column:
        return match["start"] + match["length"]

    def get_rank_key(match: Column) -> Column:
        return F.struct(match["merit"], -match["length"], -match["start"])

    def suppresses(other: Column, match: Column) -> Column:
        overlap = F.least(get_end(other), get_end(match)) - F.greatest(
            other["start"], match["start"]
        )
        return (2 * overlap > match["length"]) & (
            get_rank_key(other) > get_rank_key(match)
        )

    best_matches = F.filter(
        matches,
        lambda match: ~F.exists(matches, lambda other: suppresses(other, match)),
    )
    return F.transform(best_matches, lambda match: match.dropFields("merit"))
