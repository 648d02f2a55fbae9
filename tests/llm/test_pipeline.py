"""The corpus pipeline on odd documents and on a small corpus."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_texts import invented


def test_stages_keep_columns_and_survive_odd_rows(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "s", 0), (-3, "1 2 3", None, "s", 5)],
                                "doc_id long, text string, lang string, source string, n_chars long")
    docs = documents.limit(40).unionByName(odd.select(*[F.col(f.name).cast(f.dataType) for f in documents.schema]))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == documents.columns
        assert 0 < kept.count() <= 43
        assert stage(spark, docs.limit(0), sf001).count() == 0


def test_run_packs_what_the_stages_keep(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(ids) < spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 2048


def test_texts_stay_when_no_language_is_known(spark, sf001):
    docs = spark.createDataFrame([(1, "some clean words", None), (2, None, None), (3, "12 !", None), (4, "\u0436", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.drop_unknown_languages(spark, docs, sf001).collect()} == {1, 4}


def test_rows_are_judged_one_by_one_whatever_their_ids(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    toxic = documents.join(corpus_pipeline.drop_toxic(spark, documents, sf01), "doc_id", "left_anti").first().text
    # made-up rows: one without doc_id, one stored twice, and a toxic text that has the id of a clean one
    alone, twice = invented(1, 20), invented(2, 20)
    odd = spark.createDataFrame([(None, alone), (-7, twice), (-7, twice), (-7, toxic)], "doc_id long, text string")
    docs = documents.unionByName(odd.select("doc_id", "text"), allowMissingColumns=True)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf01).collect(), documents.schema)
        found = sorted((r.doc_id is None, r.text) for r in docs.where("doc_id is null or doc_id = -7").collect())
        copies = 2 if name in ("toxicity", "language") else 1
        assert found == [(False, twice)] * copies + [(True, alone)]
