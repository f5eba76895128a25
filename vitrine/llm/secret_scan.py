"""Secret scans: broad patterns propose candidates, and a random forest removes the false ones.

The forest sees a candidate's length, how its characters follow one another, how much of it is
dictionary words, the path of its document and the words around it. It learns from findings that
people have labelled, so it adapts to the placeholders and checksums of a corpus.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, product
from math import log2

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    zeroifnull,
)

from vitrine.llm.batches import (
    Batches,
    as_objects,
    map_texts,
    map_texts_with_setup,
    slice_by_bytes,
    sanitize_text,
)
from vitrine.llm.sampling import bounded_sample
from vitrine.llm.words import tokenize_normalized
from vitrine.operators.profiling import total
from vitrine.scratch import scratch_scope, stage

# Each pattern has one group, the candidate. Where two overlap, the earlier rule wins.
SECRET_PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([\w+/=]+(?:\s+[\w+/=]+)*)",
    "url_password": r"://[^\s/:@]+:([^\s/@]{4,})@",
    "assignment": r"(?i)(?:key|token|secret|pass|pwd|auth|credential)\w{0,20}[\"']? ?(?:=>|:=|[:=])"
    r" ?[\"']?([^\s\"',;]{5,}[^\s\"',;.])",
    "long_token": r"([\w+/-]{20,}(?:\.[\w-]{10,}){0,2}={0,2})",
}
# A long token of letters in a single case is just a long word.
PLAIN_WORD = re.compile(r"[A-Z]?[a-z]+")
CONTEXT_CHARS = 48
CONTEXT_WORDS = 3
# Words of placeholders and identifiers, which prose may lack.
CODE_WORDS = (
    "access account admin auth bearer change client config default demo dummy enter environ example"
    " fake false here hidden insert local name none null password placeholder private public"
    " redacted replace request sample secret server settings string test todo token true user value"
    " your"
).split()
MIN_WORD_LETTERS = 4
CHARACTER_CLASSES = (str.islower, str.isupper, str.isdigit, bool)
NUM_SHAPE_FEATURES = 5 + len(CHARACTER_CLASSES) ** 2
WORD_FEATURE_BUCKETS = {"path_words": 32, "nearest_word": 128, "nearby_words": 128}
FINDING_COLUMNS = ["path", "value", "before", "after"]
CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {"start": pa.int32(), "end": pa.int32()}
        | dict.fromkeys(["rule", "value", "before", "after"], pa.string())
    )
)


def find_candidates(documents: DataFrame) -> DataFrame:
    """One row per possible secret in the whole `text` of rows that also have `doc_id` and `path`.

    Gives `doc_id`, `path`, `start` and exclusive `end` in code points, the `rule`, the `value` and
    the text `before` and `after` it. Null and empty texts have none, a repeated row repeats its
    candidates, and other columns are ignored.
    """
    fields = (
        "start int, end int, rule string, value string, before string, after string"
    )
    found = map_texts(_extract_candidates, "text", f"array<struct<{fields}>>")
    return documents.select("doc_id", "path", inline(found))


def build_corpus_dictionary(documents: DataFrame, min_share: float = 1e-5) -> list[str]:
    """The words that make up at least `min_share` of all texts, so `1 / min_share` at most."""
    counts = documents.select(sanitize_text("text")).mapInArrow(
        _count_words, "word string, n bigint"
    )
    with scratch_scope():
        counts = stage(counts.groupBy("word").agg(F.sum("n").alias("n")))
        common = counts.filter(
            col("n") >= min_share * counts.agg(total("n")).first()[0]
        )
        return sorted(row["word"] for row in common.dropna().collect())


@dataclass(frozen=True)
class SecretFilter:
    """A trained forest with its dictionary. Without a forest, every candidate is a secret."""

    forest: PipelineModel | None
    dictionary: Sequence[str]

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each candidate's `score` and `is_secret`, in place of columns of those names."""
        if self.forest is None:
            scored = candidates.withColumn("score", lit(1.0))
        else:
            rows = candidates.drop("score").select(
                struct("*").alias("row"), *FINDING_COLUMNS
            )
            voted = self.forest.transform(_describe(rows, self.dictionary))
            score = zeroifnull(get(vector_to_array("probability"), 1))
            scored = voted.select("row.*", score.alias("score"))
        return scored.withColumn("is_secret", col("score") >= threshold)


def train_secret_filter(
    findings: DataFrame, dictionary: Sequence[str] = (), max_findings: int = 20_000
) -> SecretFilter:
    """Fit the forest on at most `max_findings` candidates that have a boolean `is_secret`.

    Repeated findings count once, null texts are empty and unlabelled rows are ignored. With no
    labelled finding at all, the filter removes nothing.
    """
    dictionary = sorted({*CODE_WORDS, *dictionary})
    labelled = findings.selectExpr(*FINDING_COLUMNS, "double(is_secret) AS label")
    hashers = [
        HashingTF(
            inputCol=name, outputCol=f"{name}_hashed", numFeatures=width, binary=True
        )
        for name, width in WORD_FEATURE_BUCKETS.items()
    ]
    inputs = ["shape", *(hasher.getOutputCol() for hasher in hashers)]
    forest = RandomForestClassifier(
        numTrees=40, maxDepth=10, featureSubsetStrategy="0.3", seed=0
    )
    sized = VectorSizeHint(
        inputCol="shape", size=NUM_SHAPE_FEATURES, handleInvalid="optimistic"
    )
    steps = [
        sized,
        *hashers,
        VectorAssembler(inputCols=inputs, outputCol="features"),
        forest,
    ]
    with scratch_scope():
        sample = bounded_sample(
            labelled.dropna(subset="label"), FINDING_COLUMNS, max_findings
        )
        # The forest draws per partition, so a fixed layout makes it the same on any cluster.
        in_order = sample.repartition(4, *FINDING_COLUMNS).sortWithinPartitions(
            *sample.columns
        )
        described = _describe(in_order, dictionary)
        fitted = None if sample.isEmpty() else Pipeline(stages=steps).fit(described)
    return SecretFilter(fitted, dictionary)


def _describe(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    """Add the numbers that describe each value, and the lists of `WORD_FEATURES`."""

    def words(column: str) -> Column:
        spaced = regexp_replace(sanitize_text(column), r"(\p{Ll})(\p{Lu})", "$1 $2")
        return regexp_extract_all(lower(spaced), lit(r"\p{L}+"), 0)

    shape = map_texts_with_setup(
        lambda: _ShapeFeatureExtractor(dictionary).measure_all, "value", "array<double>"
    )
    leading = F.slice(reverse(words("before")), 1, CONTEXT_WORDS)
    features = {
        "shape": array_to_vector(shape),
        "path_words": words("path"),
        "nearest_word": F.slice(leading, 1, 1),
        "nearby_words": concat(leading, F.slice(words("after"), 1, CONTEXT_WORDS)),
    }
    return findings.withColumns(features)


class _ShapeFeatureExtractor:
    """Measures values inside a task."""

    def __init__(self, dictionary: Sequence[str]):
        self._words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            self._words.add_word(word)
        self._words.make_automaton()

    def measure_all(self, values: pa.Array) -> pa.Array:
        return pa.array(map(self._measure, as_objects(values)), pa.list_(pa.float64()))

    def _measure(self, value: str) -> list[float]:
        """Length, entropy, dictionary coverage, and the shares of each kind of transition."""
        length = max(len(value), 1)
        shares = (count / length for count in Counter(value).values())
        entropy = -sum(share * log2(share) for share in shares)
        matches = self._words.iter(value.lower())
        covered = {last - step for last, letters in matches for step in range(letters)}
        steps = Counter(ord(second) - ord(first) for first, second in pairwise(value))
        moves = Counter(pairwise(map(_character_class, value)))
        possible_moves = product(range(len(CHARACTER_CLASSES)), repeat=2)
        counts = [
            len(covered),
            steps[0],
            steps[1],
            *(moves[move] for move in possible_moves),
        ]
        return [len(value), entropy, *(count / length for count in counts)]


def _character_class(sign: str) -> int:
    return next(
        number for number, belongs in enumerate(CHARACTER_CLASSES) if belongs(sign)
    )


def _extract_candidates(texts: pa.Array) -> pa.Array:
    """Arrow's automata pick out the few texts that match, and only those are searched for spans."""
    spans = [[] for _ in range(len(texts))]
    for rule, pattern in SECRET_PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans[row] += [
                (*match.span(1), rule)
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII)
                if rule != "long_token" or not PLAIN_WORD.fullmatch(match[1])
            ]
    found = [
        (
            sorted(_iter_spans_with_context(texts[row].as_py(), text_spans))
            if text_spans
            else []
        )
        for row, text_spans in enumerate(spans)
    ]
    return pa.array(found, CANDIDATES_TYPE)


def _iter_spans_with_context(
    text: str, spans: list[tuple[int, int, str]]
) -> Iterator[tuple]:
    is_taken = np.zeros(len(text), bool)
    for start, end, rule in spans:
        if not is_taken[start:end].any():
            is_taken[start:end] = True
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            yield start, end, rule, text[start:end], before, text[
                end : end + CONTEXT_CHARS
            ]


def _count_words(batches: Batches) -> Batches:
    """Count words slice by slice. Those that can't be dictionary words count as null."""
    for texts in (
        batch[0][part] for batch in batches for part in slice_by_bytes(batch[0])
    ):
        words = tokenize_normalized(texts)
        is_usable = pc.match_substring_regex(
            words.vocabulary, f"^[a-z]{{{MIN_WORD_LETTERS},30}}$"
        )
        usable = pc.if_else(is_usable, words.vocabulary, None)
        yield pa.record_batch({"word": usable, "n": np.bincount(words.ids)})
