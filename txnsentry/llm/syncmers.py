"""Document fingerprinting with closed syncmers (Edgar, 2021), using built-in Spark expressions.

A k-mer, here k consecutive tokens (words or characters), is an *anchor* if its minimum s-mer is its first or last.
Selection depends only on the k-mer itself, so a passage has the same anchors at any position, and an edit affects
only the anchors it overlaps. At least one of any k - s consecutive k-mers is an anchor, so two texts that share
2k - s - 1 consecutive tokens share an anchor.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    inline,
    lag,
    least,
    lit,
    named_struct,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from txnsentry.errors import InputError, require_columns
from txnsentry.llm.rows import (
    KEY,
    document_key,
    let,
    select_aliased,
    checkpoint_and_release,
)

K, S = 5, 2
WORDS, CHARACTERS = r"\s+", ""
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
# The range skips the script lookup for most characters. Its literal upper bound makes Java lookbehind use code points.
_UNSPACED_CHAR_PATTERN = f"[[\u0e00-\U0010ffff]&&[{_UNSPACED_SCRIPTS}]]"
# Like WORDS, but each character of a script written without spaces is a separate token.
TOKEN_SPLIT_PATTERN = rf"\s+|(?={_UNSPACED_CHAR_PATTERN})|(?<={_UNSPACED_CHAR_PATTERN})"
# In tokens: the minimum duplicate passage length, and the maximum gap between the starts of its matching anchors.
MIN_PASSAGE, MAX_GAP = 50, 20


def compute_fingerprint(
    text: Column, k: int = K, s: int = S, split_pattern: str | None = None
) -> Column:
    """Return all anchors of a text in order, as an array of (``position`` in tokens, ``hash``).

    Unless ``split_pattern`` is given, the text is split on ``TOKEN_SPLIT_PATTERN``. If that yields no anchor, it is
    split into characters instead, with whitespace normalized to one space between words.

    Null or blank text has no anchors. Text too short to contain one gets a single anchor covering the whole text. The
    result depends only on the text, not on ids, duplicate rows or other columns. A first or last s-mer that ties for
    the minimum counts as the minimum.
    """
    if not 0 < s < k - 1:
        raise InputError("s must be positive and at least two less than k")

    def extract_anchors(tokens: Column, fallback: Column | None = None) -> Column:
        return let(
            transform(tokens, lambda token: xxhash64(token)),
            lambda hashes: _select_syncmers(hashes, k, s, fallback),
        )

    if split_pattern is not None:
        return extract_anchors(_tokenize(text, split_pattern))
    characters = _tokenize(array_join(_tokenize(text, WORDS), " "), CHARACTERS)
    return extract_anchors(
        _tokenize(text, TOKEN_SPLIT_PATTERN), extract_anchors(characters)
    )


def likeness(one: Column, other: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1. Identical fingerprints score 1, even if empty.

    This is the Jaccard similarity over anchors and adjacent anchor pairs. A pair matches only if both anchors and
    their distance match, so moving a passage lowers the score slightly while scrambling it lowers the score sharply.
    """

    def jaccard(signatures: Column) -> Column:
        total_size = size(signatures[0]) + size(signatures[1])
        intersection_size = size(array_intersect(signatures[0], signatures[1]))
        return let(
            intersection_size,
            lambda n_shared: coalesce(
                try_divide(n_shared, total_size - n_shared), lit(1.0)
            ),
        )

    return let(
        array(let(one, _anchor_signatures), let(other, _anchor_signatures)), jaccard
    )


def shared_passages(one: Column, other: Column, k: int = K) -> Column:
    """Return the passages two fingerprints share, as an array of (``start``, ``other_start``, ``length``) in tokens.

    Anchors that occur exactly once in each text are matched, and overlapping matches with the same shift are merged
    into a passage. The result is sorted by ``start``.
    """

    def tag_side(anchors: Column, side: int) -> Column:
        return transform(
            anchors,
            lambda a: _named_struct(
                hash=a["hash"], side=lit(side), position=a["position"]
            ),
        )

    def match_anchors(sorted_anchors: Column) -> Column:
        def matches_next(index: Column) -> Column:
            return get(sorted_anchors, index)["hash"].eqNullSafe(
                get(sorted_anchors, index + 1)["hash"]
            )

        def is_unique_pair(i: Column) -> Column:
            return (
                matches_next(i)
                & ~matches_next(i - 1)
                & ~matches_next(i + 1)
                & (sorted_anchors[i]["side"] < sorted_anchors[i + 1]["side"])
            )

        pair_indices = F.filter(_indices(size(sorted_anchors) - 1), is_unique_pair)
        return transform(
            pair_indices,
            lambda i: _named_struct(
                shift=sorted_anchors[i + 1]["position"] - sorted_anchors[i]["position"],
                start=sorted_anchors[i]["position"],
            ),
        )

    def chain_matches(matches: Column) -> Column:
        def continues_passage(i: Column) -> Column:
            previous = get(matches, i - 1)
            current = get(matches, i)
            return (
                (previous["shift"] == current["shift"])
                & (current["start"] - previous["start"] <= k)
            ).eqNullSafe(True)

        def build_passage(first: Column, last: Column) -> Column:
            start = matches[first]["start"]
            end = matches[last]["start"] + k
            return _named_struct(
                start=start,
                other_start=start + matches[first]["shift"],
                length=end - start,
            )

        indices = _indices(size(matches))
        first_indices = F.filter(indices, lambda i: ~continues_passage(i))
        last_indices = F.filter(indices, lambda i: ~continues_passage(i + 1))
        return zip_with(first_indices, last_indices, build_passage)

    merged = sort_array(concat(tag_side(one, 0), tag_side(other, 1)))
    return sort_array(let(sort_array(let(merged, match_anchors)), chain_matches))


def find_duplicate_passages(
    docs: DataFrame,
    min_length: int = MIN_PASSAGE,
    max_gap: int = MAX_GAP,
    k: int = K,
    s: int = S,
    split_pattern: str = WORDS,
) -> DataFrame:
    """Find passages seen in earlier documents: ``doc_id``, ``start``, ``length``, ``origin_id`` and ``origin_start``.

    Each anchor is matched only to its first occurrence in the corpus, so a passage produces one row per document
    regardless of how many share it. The n-th occurrence of an anchor in a text matches only another n-th occurrence,
    which keeps repetitive texts aligned. Matches with the same origin and shift are chained across gaps of up to
    ``max_gap``, which bridges substituted words and boilerplate first seen elsewhere. ``n_matched`` counts the tokens
    covered by anchors, and must reach ``min_length`` minus the k - s - 1 tokens that may be uncovered at each end.

    Documents are ordered by id (nulls last), then by text hash, and are deduplicated on both. Repeats within the
    origin document are not reported. Null and blank texts never match, and other columns are ignored. Texts are never
    truncated, and empty input returns an empty result.
    """
    require_columns(docs.columns, ["doc_id", "text"])
    if min_length < 3 * k - 2 * s - 1 or max_gap < k - s:
        raise InputError(
            "min_length must be at least 3k - 2s - 1, and max_gap at least k - s"
        )
    doc_columns = {
        "doc_id": col("doc_id"),
        "anchors": _group_positions_by_hash(
            compute_fingerprint(col("text"), k, s, split_pattern)
        ),
    }
    anchors = checkpoint_and_release(
        select_aliased(docs, document_key() | doc_columns)
    ).select(*KEY, "doc_id", inline("anchors"))
    occurrences = anchors.select(
        *KEY, "doc_id", "hash", posexplode("positions").alias("use", "position")
    )
    document = struct(*KEY, "doc_id").alias("document")
    keyed_occurrences = occurrences.select(
        xxhash64("hash", "use").alias("hash"), document, "position"
    )

    first_occurrence = F.min(
        struct(
            col("document").alias("origin"), col("position").alias("origin_position")
        )
    )
    anchor_stats = keyed_occurrences.groupBy("hash").agg(
        first_occurrence.alias("first"), count("*").alias("n")
    )
    matches = keyed_occurrences.join(
        checkpoint_and_release(anchor_stats.filter("n > 1").select("hash", "first.*")),
        "hash",
    ).filter("document != origin")
    with_shift = matches.selectExpr(
        "document", "origin", "origin_position - position AS shift", "position"
    )

    alignment_window = Window.partitionBy("document", "origin", "shift").orderBy(
        "position"
    )
    with_gap = with_shift.withColumn(
        "gap", col("position") - lag("position").over(alignment_window)
    )
    chained = with_gap.withColumn(
        "passage", count_if(col("gap") > max_gap).over(alignment_window)
    )
    passages = chained.groupBy("document", "origin", "shift", "passage").agg(
        expr("min(position) AS start"),
        expr(f"max(position) - min(position) + {k} AS length"),
        expr(f"sum(if(gap < {k} AND gap <= {max_gap}, gap, {k})) AS n_matched"),
    )
    return passages.filter(col("n_matched") >= min_length - 2 * (k - s - 1)).selectExpr(
        "document.doc_id",
        "start",
        "length",
        "origin.doc_id AS origin_id",
        "start + shift AS origin_start",
        "n_matched",
    )


def _group_positions_by_hash(anchors: Column) -> Column:
    """Return each distinct ``hash`` in a fingerprint with its ``positions`` in ascending order."""

    def group_by_hash(sorted_anchors: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            indices = _indices(size(sorted_anchors))
            return F.filter(
                indices,
                lambda i: ~get(sorted_anchors, i + step)["hash"].eqNullSafe(
                    sorted_anchors[i]["hash"]
                ),
            )

        def build_group(first: Column, last: Column) -> Column:
            positions = transform(
                sequence(first, last), lambda i: sorted_anchors[i]["position"]
            )
            return _named_struct(
                hash=sorted_anchors[first]["hash"], positions=positions
            )

        return zip_with(find_boundaries(-1), find_boundaries(1), build_group)

    return let(
        sort_array(
            transform(
                anchors, lambda a: _named_struct(hash=a["hash"], position=a["position"])
            )
        ),
        group_by_hash,
    )


def _tokenize(text: Column, split_pattern: str) -> Column:
    return array_remove(split(coalesce(text, lit("")), split_pattern), "")


def _select_syncmers(
    token_hashes: Column, k: int, s: int, fallback: Column | None
) -> Column:
    def hash_ngram(start: Column, length: int) -> Column:
        return xxhash64(
            token_hashes[start],
            *[token_hashes[start + offset] for offset in range(1, length)],
        )

    def find_syncmer_starts(smers: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            middle = [smers[start + offset] for offset in range(1, k - s)]
            return least(smers[start], smers[start + (k - s)]) <= (
                least(*middle) if middle[1:] else middle[0]
            )

        return F.filter(_indices(size(token_hashes) - (k - 1)), is_closed_syncmer)

    def build_anchors(starts: Column) -> Column:
        whole_text_anchor = array(
            _named_struct(position=lit(0), hash=xxhash64(token_hashes))
        )
        anchors = transform(
            starts,
            lambda start: _named_struct(position=start, hash=hash_ngram(start, k)),
        )
        needs_fallback = (size(starts) == 0) & (size(token_hashes) > 0)
        return when(
            needs_fallback, whole_text_anchor if fallback is None else fallback
        ).otherwise(anchors)

    smer_hashes = transform(
        _indices(size(token_hashes) - (s - 1)), lambda start: hash_ngram(start, s)
    )
    return let(let(smer_hashes, find_syncmer_starts), build_anchors)


def _anchor_signatures(anchors: Column) -> Column:
    def hash_adjacent_pair(i: Column) -> Column:
        anchor, next_anchor = anchors[i], anchors[i + 1]
        return xxhash64(
            anchor["hash"],
            next_anchor["hash"],
            next_anchor["position"] - anchor["position"],
        )

    return array_union(
        anchors["hash"], transform(_indices(size(anchors) - 1), hash_adjacent_pair)
    )


def _indices(n: Column) -> Column:
    return when(n > 0, sequence(lit(0), n - 1)).otherwise(array().cast("array<int>"))


def _named_struct(**fields: Column) -> Column:
    return named_struct(
        *[part for name, value in fields.items() for part in (lit(name), value)]
    )
