"""Every operator and pipeline stage on odd rows and on an empty table."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keytally.llm import (bpe, exact_dedup, packing, quality_classifier, quality_rules, secret_scan, simhash,
                          substring_dedup, token_files, toxicity)
from keytally.session import work_dir


def ratings(docs):
    return docs.select("doc_id", F.when(F.length("text") > 100, 2).otherwise(0).alias("grade"),
                       F.lit(0).alias("toxic")).dropDuplicates(["doc_id"])


def tokens(docs):
    path = work_dir(docs.sparkSession, "odd")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.token_checksums(token_files.read_token_files(docs.sparkSession, path))


BYTE_LEVEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
OPERATORS = {
    "substring_dedup": substring_dedup.remove_repeated_passages,
    "simhash": simhash.near_duplicates,
    "exact_dedup": exact_dedup.exact_duplicates,
    "secret_scan": secret_scan.scan_documents,
    "toxicity": lambda docs: toxicity.score_documents(docs, toxicity.train(docs, ratings(docs))),
    "token_files": tokens,
    "bpe": lambda docs: bpe.decode_documents(bpe.encode_documents(docs, BYTE_LEVEL, piece_chars=1000), BYTE_LEVEL),
    "quality_classifier": lambda docs: quality_classifier.grade_documents(
        docs, quality_classifier.train(docs, ratings(docs))),
    "quality_rules": quality_rules.rule_ledger,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(name, odd_docs, no_docs, tokenizers_dir):
    ids = sorted((r["doc_id"] for r in odd_docs.collect()), key=str)
    assert sorted((r["doc_id"] for r in OPERATORS[name](odd_docs).collect()), key=str) == ids
    assert OPERATORS[name](no_docs).collect() == []


def test_packing_covers_every_token(odd_docs, no_docs, tokenizers_dir):
    pieces = packing.pack_documents(odd_docs, BYTE_LEVEL).collect()
    encoded = bpe.encode_documents(odd_docs, BYTE_LEVEL).collect()
    assert sum(p["length"] for p in pieces) == sum(len(r["ids"]) // 4 + 1 for r in encoded)
    assert packing.pack_documents(no_docs, BYTE_LEVEL).collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:4]])
def test_stages_keep_columns(stage, spark, odd_docs, no_docs):
    kept = stage(spark, odd_docs, "")
    assert kept.columns == odd_docs.columns
    assert 0 < kept.count() <= odd_docs.count()
    assert stage(spark, no_docs, "").collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:3]])
def test_stages_keep_values_of_columns_with_internal_looking_names(stage, spark):
    docs = spark.createDataFrame([(1, "a text", "mine", "too")],
                                 "doc_id long, text string, __doc_id string, __text_hash string")
    assert [tuple(r) for r in stage(spark, docs, "").collect()] == [(1, "a text", "mine", "too")]


def test_quality_stage_and_run(spark, odd_docs, tokenizers_dir):
    folder = work_dir(spark, "tables")
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (4, 0, None), (6, None, 1)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    assert corpus_pipeline.drop_low_quality(spark, odd_docs, folder).columns == odd_docs.columns
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_copies_leave_one_row(spark, odd_docs):
    once = exact_dedup.keep_one_of_each(odd_docs).collect()
    squeezed = ["".join((r["text"] or "").split()) for r in once if "日" not in (r["text"] or "")]
    assert len(squeezed) == len(set(squeezed))
    assert sum(r["doc_id"] == 6 for r in once) == 2  # one row of each of its texts
