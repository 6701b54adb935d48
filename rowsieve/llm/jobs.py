"""Jobs that run the text operators with production settings on a folder of Parquet tables.

``documents`` has ``doc_id, text, lang, source``; ``labels`` has ``doc_id, quality, toxic`` for a subset of documents;
``benchmark`` has ``item_id, text``; and ``pages`` has ``page_id, url, html``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsieve.functions import sql
from rowsieve.llm.decontamination import find_contamination
from rowsieve.llm.frames import with_join_hint
from rowsieve.llm.importance import fit_importance, importance_resample
from rowsieve.llm.language import fit_language_model, identify_languages
from rowsieve.llm.licenses import scan_licenses
from rowsieve.llm.main_text import extract_main_text
from rowsieve.llm.mixing import assign_round_robin_weights, plan_mix
from rowsieve.llm.near_duplicates import find_near_duplicate_groups
from rowsieve.llm.quality_rules import apply_quality_rules
from rowsieve.llm.secret_scan import DEFAULT_RULES, scan_secrets
from rowsieve.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from rowsieve.plans.shaping import repartition_if_small
from rowsieve.plans.storage import materialize_with_stats

# Spark's 64 MB default uses about 100 MB of off-heap memory per task, with no benefit for text workloads.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = {"budget": 1.5, "max_repeats": 2.0}
# Phrases whose exact matches are counted in the license report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, and set an Arrow batch size suited to long texts unless the session already has one."""
    spark.conf.set(
        BATCH_BYTES_CONFIG_KEY, spark.conf.get(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    )
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents with at least 85% 3-word shingle similarity."""
    return find_near_duplicate_groups(
        read_documents(spark, folder), width=3, threshold=0.85
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, and the count and position range of exact ``BASE_PHRASES`` matches."""
    is_base = (
        f"n.edits = 0 AND array_contains({sql.string_array(BASE_PHRASES)}, n.phrase)"
    )
    scanned = scan_licenses(read_documents(spark, folder)).selectExpr(
        "*", f"filter(notices, n -> {is_base}) AS base"
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        f"{_format_structs('notices', 'label', 'start', 'end', 'edits')} AS spans",
    )


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, and whether both it and its source pass the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    return apply_quality_rules(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_words')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_rate",
        "host_ok",
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language. The 20% of documents marked ``held_out`` are excluded from training."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(0, of=5)
    return identify_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        F.expr(
            "array_join(transform(mixture, m -> format_string('%s:%.3f', m.language, m.share)), ',') AS mixture"
        ),
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for known formats. Secret values are omitted."""
    kinds = [secret_format.kind for secret_format in DEFAULT_RULES.shapes]
    known_format_spans = (
        f"filter(spans, s -> array_contains({sql.string_array(kinds)}, s.kind))"
    )
    return scan_secrets(read_documents(spark, folder)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({_format_structs(known_format_spans, 'kind', 'start', 'end')}, 256) AS base_sha256",
        f"{_format_structs('spans', 'kind', 'start', 'end')} AS spans",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = repartition_if_small(read_table(spark, folder, "pages"), "page_id").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages).selectExpr("*", "bigint(length(text)) AS n_chars")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the labeled documents, holding out 25% for evaluation."""
    labels = read_table(spark, folder, "labels").where(~_in_fold(2, of=4))
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with the model from ``train_toxicity_model``, and return the spans of its toxic sentences."""
    scored = score_toxicity(
        read_documents(spark, folder),
        train_toxicity_model(spark, folder),
        threshold=TOXICITY_THRESHOLD,
    )
    return scored.select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.expr(_format_structs("sentences", "start", "end")).alias("sentences"),
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing at least half of any benchmark item, with the maximum containment and matched items."""
    return find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).selectExpr(
        "doc_id",
        "contaminated",
        "coalesce(array_max(matches.containment), 0D) AS containment",
        f"{_format_structs('matches', 'item_id')} AS items",
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Compute importance weights with the documents labeled high quality as the target, and flag a 75% sample."""
    docs = read_documents(spark, folder)
    good_ids = materialize_with_stats(
        read_table(spark, folder, "labels").where("quality = 1").select("doc_id")
    )
    model = fit_importance(
        docs,
        docs.join(
            with_join_hint(good_ids.rows, good_ids.n_bytes), "doc_id", "left_semi"
        ),
    )
    return importance_resample(docs, model, share=0.75)


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words ``taken`` per document for a mix of 150% of the corpus, using each at most twice."""
    weights = assign_round_robin_weights(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS
    )
    mix_plan = plan_mix(read_documents(spark, folder), weights, **MIX_SETTINGS)
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row's id hashes to ``fold`` out of ``of`` folds. Null ids give null and are never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _format_structs(array_expr: str, *field_names: str) -> str:
    """Build SQL that formats an array of structs as a string, joining fields with colons and structs with commas."""
    field_exprs = ", ".join(f"string(entry.{sql.quote(name)})" for name in field_names)
    return f"array_join(transform({array_expr}, entry -> concat_ws(':', {field_exprs})), ',')"
