"""License detection in documents, using only built-in DataFrame functions.

Documents and templates are split into overlapping windows of word shingles. MinHash LSH on the document windows
retrieves candidate templates, and each candidate is then verified by computing its exact shingle containment.

Recall guarantee: a template of ``n`` shingles is indexed by all its windows of width ``w``, the largest power of two
with ``1.5 w <= n + 1``, capped at ``MAX_WINDOW``. Document windows have a stride of ``w / 2``, so a verbatim copy
contains a window identical to a template window, which always collides. Disjoint windows cover at least 40% of a
copy, so if a fraction ``e`` of its shingles is modified, some window has at most ``2.5 e`` modified. The number of
bands is chosen so that this window collides with high probability. Shingles that appear in no template are dropped
from the windows, which can only increase their similarity and avoids repeatedly hashing most of the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    greatest,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from caudal.llm.license_texts import TEMPLATE_SCHEMA, TEMPLATES
from caudal.llm.minhash import num_bands_for_similarity
from caudal.operators.frames import create_literal_df
from caudal.operators.joins import Lookup
from caudal.storage.workspace import Scratch, materialize

WORD_PATTERN = r"[\p{L}\p{N}]+"
SHINGLE_WORDS = 3
MAX_WINDOW = 16
ROWS_PER_BAND = 2
# Minimum fraction of a template copy that is covered by disjoint windows.
WINDOW_COVERAGE = 0.4


def num_bands_for_containment(min_containment: float, miss_probability: float) -> int:
    """Return the number of LSH bands needed to miss a copy's best window with at most ``miss_probability``."""
    intact_fraction = 1 - (1 - min_containment) / WINDOW_COVERAGE
    return num_bands_for_similarity(
        intact_fraction / (2 - intact_fraction), ROWS_PER_BAND, miss_probability
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id`` with the ``licenses`` detected in its full ``text`` and the supporting ``matches``.

    ``templates`` has the columns ``template`` (a unique name), ``license`` and ``text``, and defaults to a set of
    common licenses. Texts are compared as lowercase words, ignoring separators. Each match has the template, its
    license, the ``containment`` (the fraction of the template's distinct shingles found in the text) and the positions
    of the first and last matched word. ``licenses`` is sorted and excludes matches superseded by a better one, such as
    the two-clause BSD license within the three-clause one. Tied matches are all kept.

    Null or empty texts produce empty arrays, and templates with fewer than three words never match. Rows with the same
    id, including null, are scanned separately and merged into one output row. Other columns are ignored, and empty
    input returns no rows. The texts are read once and are not shuffled.
    """
    if not 0.7 <= min_containment <= 1:
        raise ValueError("min_containment must lie between 0.7 and 1.")
    if templates is None:
        templates = create_literal_df(docs.sparkSession, TEMPLATES, TEMPLATE_SCHEMA)
    num_bands = num_bands_for_containment(min_containment, miss_probability)
    with Scratch() as scratch:
        template_shingles = scratch.store(_shingle_templates(templates))
        vocabulary = template_shingles.groupBy("shingle").agg(
            collect_set("width").alias("widths"),
            collect_set("wording").alias("holders"),
        )
        texts = docs.select(
            struct("doc_id", xxhash64("text").alias("digest")).alias("owner"), "text"
        )
        hits = scratch.store(
            Lookup(vocabulary, ["shingle"]).join(_extract_shingles(texts))
        )
        candidates = _retrieve_candidates(
            scratch.store(_build_document_windows(hits)),
            _build_template_windows(template_shingles),
            num_bands,
        )
        matches = materialize(_verify_candidates(hits, candidates, min_containment))

    all_docs = docs.select("doc_id").unionByName(matches, allowMissingColumns=True)
    matches_by_doc = all_docs.groupBy("doc_id").agg(
        sort_array(collect_list("match")).alias("found")
    )
    best_matches = F.filter(
        "found",
        lambda match: ~exists(
            "found", lambda other: _supersedes_match(other, match, min_containment)
        ),
    )
    return matches_by_doc.select(
        "doc_id",
        sort_array(array_distinct(best_matches["license"])).alias("licenses"),
        transform("found", lambda match: match.dropFields("shingles")).alias("matches"),
    )


def _extract_shingles(texts: DataFrame) -> DataFrame:
    """Explode each ``owner``'s text into one row per ``shingle``, with the ``position`` of its first word."""
    tokenized = texts.select(
        "owner", regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words")
    )
    num_shingles = greatest(size("words") - (SHINGLE_WORDS - 1), lit(0))
    shifted_words = [
        F.slice("words", offset + 1, num_shingles).alias(f"word_{offset}")
        for offset in range(SHINGLE_WORDS)
    ]
    ngrams = tokenized.select(
        "owner", posexplode(arrays_zip(*shifted_words)).alias("position", "run")
    )
    return ngrams.select("owner", "position", concat_ws(" ", "run.*").alias("shingle"))


def _shingle_templates(templates: DataFrame) -> DataFrame:
    """Return each template's shingles with its ``length``, window ``width`` and metadata struct (``wording``)."""
    valid_templates = templates.filter("template IS NOT NULL AND license IS NOT NULL")
    texts = valid_templates.groupBy(struct("template", "license").alias("owner")).agg(
        F.max("text").alias("text")
    )
    per_template = Window.partitionBy("owner")
    with_counts = _extract_shingles(texts).withColumns(
        {
            "length": count("*").over(per_template),
            "size": size(collect_set("shingle").over(per_template)),
        }
    )
    return with_counts.selectExpr(
        "struct(owner.template, owner.license, size) AS wording",
        "position",
        "shingle",
        "length",
        f"least(shiftleft(1, length(bin(2 * (length + 1) div 3)) - 1), {MAX_WINDOW}) AS width",
    )


def _build_template_windows(template_shingles: DataFrame) -> DataFrame:
    """Return the set of ``shingles`` in every sliding window of each template."""
    window_starts_sql = (
        "sequence(greatest(position - width + 1, 0), least(position, length - width))"
    )
    return _collect_window_shingles(
        template_shingles.withColumn("window", explode(expr(window_starts_sql))),
        "wording",
    )


def _build_document_windows(hits: DataFrame) -> DataFrame:
    """Return the set of ``shingles`` in the document windows of each width, with a stride of half the width."""
    last_window_sql = "position div greatest(width div 2, 1)"
    with_width = hits.select(
        "owner", "position", "shingle", explode("widths").alias("width")
    )
    windowed = with_width.withColumn(
        "window",
        expr(
            f"explode(sequence({last_window_sql} - IF(width > 1, 1, 0), {last_window_sql}))"
        ),
    )
    return _collect_window_shingles(windowed, "owner")


def _collect_window_shingles(windowed: DataFrame, key_col: str) -> DataFrame:
    shingle_sets = windowed.groupBy(key_col, "width", "window").agg(
        sort_array(collect_set(xxhash64("shingle")))
    )
    return shingle_sets.drop("window").toDF(key_col, "width", "shingles")


def _retrieve_candidates(
    doc_windows: DataFrame, template_windows: DataFrame, num_bands: int
) -> DataFrame:
    """Return the candidate templates (``retrieved``) that share an LSH bucket with any window of each ``owner``.

    Documents with the same license repeat the same windows, so windows are deduplicated before hashing.
    """
    index = (
        _with_lsh_buckets(template_windows, num_bands)
        .groupBy("bucket")
        .agg(collect_set("wording").alias("wordings"))
    )
    collisions = Lookup(index, ["bucket"]).join(
        _with_lsh_buckets(doc_windows.select("width", "shingles").distinct(), num_bands)
    )
    by_window = _collect_templates(collisions, "width", "shingles")
    by_doc = _collect_templates(
        Lookup(by_window, ["width", "shingles"]).join(doc_windows), "owner"
    )
    return by_doc.withColumnRenamed("wordings", "retrieved")


def _with_lsh_buckets(windows: DataFrame, num_bands: int) -> DataFrame:
    """Return one row per window and band, with the hash of the band's MinHash values as ``bucket``."""
    minhash_exprs = [
        f"array_min(transform(shingles, shingle -> xxhash64(band, {row}, shingle)))"
        for row in range(ROWS_PER_BAND)
    ]
    banded = windows.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
    return banded.withColumn("bucket", xxhash64("width", *map(expr, minhash_exprs)))


def _collect_templates(df: DataFrame, *key_cols: str) -> DataFrame:
    exploded = df.select(*key_cols, explode("wordings").alias("wording"))
    return exploded.groupBy(*key_cols).agg(collect_set("wording").alias("wordings"))


def _verify_candidates(
    hits: DataFrame, candidates: DataFrame, min_containment: float
) -> DataFrame:
    """Return the best ``match`` per ``doc_id`` and candidate template whose containment meets the threshold."""
    candidate_hits = hits.join(candidates, "owner").withColumn(
        "wording", explode(array_intersect("holders", "retrieved"))
    )
    overlaps = candidate_hits.groupBy("owner", "wording").agg(
        sort_array(collect_set("shingle")).alias("shingles"),
        F.min("position").alias("first_word"),
        (F.max("position") + SHINGLE_WORDS - 1).alias("last_word"),
    )
    scored = overlaps.withColumn("containment", size("shingles") / col("wording.size"))
    match = struct(
        "wording.template",
        "wording.license",
        "containment",
        "first_word",
        "last_word",
        "shingles",
    )
    return (
        scored.filter(col("containment") >= min_containment)
        .groupBy("owner.doc_id", "wording")
        .agg(max_by(match, struct("containment", "owner.digest")).alias("match"))
        .drop("wording")
    )


def _supersedes_match(other: Column, match: Column, min_containment: float) -> Column:
    """Return whether ``other`` outranks ``match`` by containment, then size, and covers enough of its shingles."""

    def rank_key(candidate: Column) -> Column:
        return struct(
            candidate["containment"].alias("containment"),
            size(candidate["shingles"]).alias("size"),
        )

    num_shared = size(array_intersect(other["shingles"], match["shingles"]))
    return (rank_key(other) > rank_key(match)) & (
        num_shared >= min_containment * size(match["shingles"])
    )
