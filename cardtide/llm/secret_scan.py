"""Detect credentials using fixed regex patterns and a classifier for random-looking strings.

Two character-level Markov chains are trained on labelled strings, one on random strings and one on
ordinary words and identifiers. A long token is reported if its log-likelihood ratio is high. This
detects keys in unknown formats without flagging long identifiers as an entropy threshold would.

Training and scanning are DataFrame operations that run in the JVM. The model is a 67 x 67 matrix,
and scanning requires no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.arrays import find_all, let, mark_contained

BASE_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "random"

MIN_TOKEN_CHARS = 16
MIN_LOG_RATIO = 12.0

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "(?<![0-9a-f])[0-9a-f]{24,}"

# Markov state 0 is the start of a string; the other states correspond to these characters.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_NUM_STATES = len(_ALPHABET) + 1
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
# Fraction of each state's probability mass spread uniformly, so no transition has zero probability.
_SMOOTHING = 0.1

# Characters commonly repeated in separator lines and placeholders.
_PLACEHOLDER_CHARS = "-_+/xXA0"
# Words commonly used in identifiers, config keys and URLs.
_NAME_WORDS = """
abstract access account add address api application array async auth background base block body box
buffer build button cache callback change check child class click client code column command common
component config connection content context control copy count create current data database date
debug default delete description dialog directory display document download element empty enable
entry environment error event example exception execute export factory field file filter find first
font form format function generate get github global group handler header height helper http image
impl import index info input install instance interface item java job json key keyboard label layout
length library limit line link list load local lock log main manager map max message method model
module name network next node number object offset open option output package page parse path plugin
policy process project property provider proxy public query queue read record remove render request
resource response result row schema search select server service session set settings size socket
source sql src start state static status storage stream string style support system table task
template test text thread timeout type update upload url user util validate value version view
widget window with work write xml zone
""".split()


@dataclass(frozen=True)
class MarkovRatioModel:
    """Log P(random) - log P(ordinary) for each state transition, in row-major order."""

    steps: tuple[float, ...]

    def of(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a string, in nats."""
        ratio_strings = F.split(
            F.lit(",".join(f"{ratio:.3f}" for ratio in self.steps)), ","
        )
        ratios = ratio_strings.cast("array<double>")
        return F.aggregate(
            _transition_indices(token),
            F.lit(0.0),
            lambda acc, index: acc + F.get(ratios, index),
        )


def build_training_samples(
    docs: DataFrame, max_documents: int = 500, generated: int = 10_000
) -> DataFrame:
    """Build training rows of ``sample`` and ``is_random`` for use when no labelled data exists.

    The negative examples are the plain words of up to ``max_documents`` documents, sampled by id
    hash, plus ``generated`` synthetic identifiers in common naming styles. The positive examples
    are ``generated`` synthetic digests in common encodings.
    """
    id_hash = F.xxhash64("doc_id").alias("draw")
    sampled_hashes = docs.select(id_hash).orderBy("draw").limit(max_documents)
    max_hash = sampled_hashes.agg(F.max("draw")).first()[0]
    word_pattern = f"(?<!{_TOKEN_CHAR})[A-Za-z][a-z]{{3,}}+(?!{_TOKEN_CHAR})"
    words = (
        docs.where(id_hash <= F.lit(max_hash))
        .groupBy(id_hash)
        .agg(F.min("text").alias("text"))
        .select(
            F.explode(F.regexp_extract_all("text", F.lit(word_pattern), 0)).alias(
                "sample"
            )
        )
        .distinct()
    )
    seeds = docs.sparkSession.range(generated)
    negatives = words.union(seeds.select(_synthetic_identifier(F.col("id"))))
    positives = seeds.select(_synthetic_digest(F.col("id")), F.lit(True))
    return negatives.withColumn("is_random", F.lit(False)).union(positives)


def train(samples: DataFrame) -> MarkovRatioModel:
    """Fit both Markov chains on ``sample`` and ``is_random``, ignoring rows where either is null."""
    transition_col = F.explode(_transition_indices(F.col("sample"))).alias("step")
    counts_df = (
        samples.dropna(subset=["sample", "is_random"])
        .select(F.col("is_random").cast("boolean"), transition_col)
        .groupBy("is_random", "step")
        .count()
    )
    counts = Counter(
        {(is_random, transition): n for is_random, transition, n in counts_df.collect()}
    )
    state_totals: Counter[tuple[bool, int]] = Counter()
    for (is_random, transition), n in counts.items():
        state_totals[is_random, transition // _NUM_STATES] += n

    def probability(is_random: bool, transition: int) -> float:
        estimate = (counts[is_random, transition] + 1) / (
            state_totals[is_random, transition // _NUM_STATES] + _NUM_STATES
        )
        return (1 - _SMOOTHING) * estimate + _SMOOTHING / _NUM_STATES

    transitions = range(_NUM_STATES**2)
    return MarkovRatioModel(
        tuple(
            math.log(probability(True, n) / probability(False, n)) for n in transitions
        )
    )


def scan_secrets(
    docs: DataFrame,
    model: MarkovRatioModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    min_token_chars: int = MIN_TOKEN_CHARS,
) -> DataFrame:
    """Scan each full text and add ``secrets``: spans of ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points. The base kinds are a value assigned to a name such as ``password``,
    a cloud ``access`` key, and a long run of ``hex`` digits; they may overlap each other. The model
    adds ``random`` tokens not contained in any of these. Spans are sorted by start, then by kind in
    the order above. A null or empty text has no spans, and duplicate rows get the same result.
    Empty input returns no rows, and an existing ``secrets`` column is replaced.
    """
    token_pattern = f"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{{min_token_chars},}}+={{0,2}}"

    def find_spans(text: Column) -> Column:
        assignments = F.filter(
            find_all(text, F.lit(_ASSIGNMENT_PATTERN)),
            lambda span: F.length(
                F.regexp_extract(span["match"], _ASSIGNMENT_PATTERN, 2)
            )
            >= _MIN_ASSIGNED_CHARS,
        )
        random_tokens = F.filter(
            find_all(text, F.lit(token_pattern)),
            lambda span: model.of(F.btrim(span["match"], F.lit("="))) >= min_log_ratio,
        )
        spans_by_kind = (
            assignments,
            find_all(text, F.lit(_ACCESS_KEY_PATTERN)),
            find_all(text, F.lit(_HEX_PATTERN)),
            random_tokens,
        )
        return F.concat(
            *(
                _with_priority(spans, priority)
                for priority, spans in enumerate(spans_by_kind)
            )
        )

    filtered_spans = F.filter(
        mark_contained(let(F.coalesce("text", F.lit("")), find_spans)),
        lambda span: (span["priority"] < len(BASE_KINDS)) | ~span["contained"],
    )
    sorted_spans = F.sort_array(
        F.transform(filtered_spans, lambda span: span.dropFields("contained"))
    )
    kind_names = F.lit([*BASE_KINDS, LEARNED_KIND])
    secrets = F.transform(
        sorted_spans,
        lambda span: F.struct(
            F.get(kind_names, span["priority"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return docs.withColumn("secrets", secrets)


def _with_priority(spans: Column, priority: int) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            F.lit(priority).alias("priority"),
            span["end"].alias("end"),
        ),
    )


def _transition_indices(token: Column) -> Column:
    """Return a string's transition indices. Characters outside the alphabet reset to the start state."""
    states = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(_ALPHABET))
    )
    return let(
        F.array_prepend(states, 0),
        lambda path: F.transform(
            F.slice(path, 2, F.length(token)),
            lambda state, i: F.get(path, i) * _NUM_STATES + state,
        ),
    )


def _pick_by_hash(options: Column, seed: Column, salt: int) -> Column:
    return F.get(options, F.pmod(F.hash(seed, F.lit(salt)), F.size(options)))


def _synthetic_identifier(seed: Column) -> Column:
    words = F.split(F.lit(" ".join(_NAME_WORDS)), " ")
    parts = [_pick_by_hash(words, seed, salt) for salt in range(3)]
    date_str = F.date_add(F.lit("2000-01-01"), seed.cast("int")).cast("string")
    styles = [
        *(F.concat_ws(separator, *parts) for separator in ("", "_", "-", "/")),
        F.concat(parts[0], *map(F.initcap, parts[1:])),
        F.concat(*map(F.initcap, parts)),
        F.concat_ws("-", *map(F.initcap, parts)),
        F.upper(F.concat_ws("_", *parts)),
        F.concat_ws("_", *parts[:2], F.abs(F.xxhash64(seed)) % 10**8),
        F.concat_ws("/", parts[0], date_str, parts[1]),
        F.concat_ws(
            "_",
            parts[0],
            F.repeat(_pick_by_hash(F.lit(list(_PLACEHOLDER_CHARS)), seed, 0), 8),
        ),
    ]
    return _pick_by_hash(F.array(*styles), seed, len(parts))


def _synthetic_digest(seed: Column) -> Column:
    hex_str = F.sha2(seed.cast("string"), 384)
    base64_str = F.base64(F.unhex(hex_str))
    base62_str = F.translate(base64_str, "+/", "")
    encodings = [
        hex_str,
        F.upper(hex_str),
        base64_str,
        F.translate(base64_str, "+/", "-_"),
        base62_str,
    ]
    encodings += [F.upper(base62_str), F.lower(base62_str)]
    return F.left(
        _pick_by_hash(F.array(*encodings), seed, 0), (16 + seed % 32).cast("int")
    )
