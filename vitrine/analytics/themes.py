"""Cluster records into themes by title, notes and materials to suggest new sets.

Records are converted to TF-IDF vectors over all their words, including rare ones, and clustered by
k-means with cosine similarity. Feature hashing avoids the need to cap the vocabulary size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    log,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from vitrine.functions.text import words
from vitrine.operators.clustering import fit_predict_clusters
from vitrine.operators.joins import lookup_join
from vitrine.schema import RECORD_ORDER
from vitrine.scratch import stage
from vitrine.session import ensure_min_partitions

NUM_THEMES = 16
NUM_FEATURES = 2**17
# Words in more than this fraction of records, or in only one record, are dropped as uninformative.
MAX_DOCUMENT_FREQUENCY = 0.5
TERMS_PER_THEME = 6


def find_themes(
    artifacts: DataFrame, num_themes: int = NUM_THEMES, num_features: int = NUM_FEATURES
) -> DataFrame:
    """Return each record's source position, `id`, `title`, `theme` and the theme's top `terms`.

    Records with no informative words get a null theme.
    """
    materials = F.filter(
        "physicalDescription", lambda entry: entry["label"] == "Materials"
    )
    tokens = array_distinct(words("title", "notes.content", materials["content"]))
    output_cols = [*RECORD_ORDER, "id", "title"]
    documents = stage(
        ensure_min_partitions(artifacts).select(*output_cols, tokens.alias("tokens"))
    )

    vectors = stage(_build_idf_vectors(documents, num_features))
    theme = fit_predict_clusters(vectors, "vector", num_themes, num_features)
    clustered = stage(vectors.withColumn("theme", theme))
    assignments = documents.join(clustered, list(RECORD_ORDER), "left")
    terms = broadcast(stage(_top_terms(clustered)))
    return assignments.join(terms, "theme", "left").select(
        *output_cols, "theme", "terms"
    )


def _build_idf_vectors(documents: DataFrame, num_features: int) -> DataFrame:
    """Return each record's informative `words` and their inverse document frequency `vector`."""
    num_docs = documents.count()
    doc_words = documents.select(*RECORD_ORDER, explode("tokens").alias("word"))
    idf_weights = stage(
        doc_words.groupBy("word")
        .count()
        .filter(
            col("count").between(2, num_docs * MAX_DOCUMENT_FREQUENCY)
            & col("word").rlike(r"\p{L}{2}")
        )
        .select("word", log(num_docs / col("count")).alias("weight"))
    )
    entry = struct(pmod(xxhash64("word"), lit(num_features)).alias("feature"), "weight")
    return (
        lookup_join(doc_words, idf_weights, ["word"], "inner", spread_by=RECORD_ORDER)
        .groupBy(*RECORD_ORDER)
        .agg(
            sort_array(collect_list(struct("word", entry.alias("entry")))).alias(
                "found"
            )
        )
        .selectExpr(*RECORD_ORDER, "found.word AS words", "found.entry AS vector")
    )


def _top_terms(clustered: DataFrame) -> DataFrame:
    """Return one row per `theme`, with its highest-weighted words as `terms`."""
    rank_window = Window.partitionBy("theme").orderBy(desc("weight"), "word")
    return (
        clustered.select("theme", inline(arrays_zip("words", "vector.weight")))
        .groupBy("theme", col("words").alias("word"))
        .agg((count("*") * F.max("weight")).alias("weight"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= TERMS_PER_THEME)
        .groupBy("theme")
        .agg(sort_array(collect_list(struct("rank", "word")))["word"].alias("terms"))
    )
