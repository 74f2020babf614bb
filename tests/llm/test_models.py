"""Quality scores, source mixing, nearest neighbours and the pipeline."""

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import quality
from ledgerloom.llm.jobs import quality_scores
from ledgerloom.llm.mixing import mix_sources, rake
from ledgerloom.llm.neighbours import nearest
from ledgerloom.llm.quality import score_quality


def test_held_out_accuracy(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    scored = quality_scores(spark, source).join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.97


def test_quality_of_odd_rows(spark):
    rows = [(i, "good words in a row " * 5 if i % 2 else "BAD!! %%% BAD!! " * 5) for i in range(40)]
    rows += [(50, None), (51, ""), (51, ""), (52, "x " * 60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' as score", "1 as words", "2 as id")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(50, None), (99, 1)], "doc_id long, quality int")
    got = score_quality(docs, labels)
    assert got.columns == ["doc_id", "text", "words", "id", "score", "predicted"]
    found = got.collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == r.doc_id % 2 for r in found if r.doc_id < 40)
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_an_id_on_many_rows_is_learned_from_once(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(quality, "fit_rules", lambda rows: learned.append(rows.count()) or quality.RuleEnsemble(0.0, ()))
    docs = spark.createDataFrame([(i % 10 if i < 60 else 3, f"text {i}") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int")
    assert score_quality(docs, labels).count() == 300
    score_quality(docs, labels, max_rows=4)
    assert learned == [10, 4]


def test_raking_reaches_all_margins():
    tokens = np.random.default_rng(0).integers(1, 100, (4, 3, 5)).astype(float)
    targets = [np.array([0.3, 0.3, 0.2, 0.2]), np.array([0.4, 0.3, 0.3]), np.full(5, 0.2)]
    fitted = rake(tokens, targets, part=0.1)
    assert abs(fitted.sum() - tokens.sum() * 0.1) < 1e-3 and (fitted <= tokens + 1e-9).all()
    for axis, target in enumerate(targets):
        others = tuple(a for a in range(3) if a != axis)
        assert np.allclose(fitted.sum(axis=others) / fitted.sum(), target, atol=1e-4)


def test_mixed_sample_has_the_target_shares(spark):
    text = F.concat(F.lit("some words that fill a line "), (F.col("id") % 50).cast("string"))
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), text.alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        F.when(F.col("id") % 5 == 0, "de").otherwise("en").alias("lang"), F.lit("x").alias("topic"), F.lit(1).alias("row"),
    )
    got = mix_sources(docs, source={"hot": 0.1}, lang={"en": 0.5}, topic=1.0, part=0.3)
    assert got.columns == ["doc_id", "text", "source", "lang", "row", "n_tokens", "topic", "probability"]
    total, hot, en = got.agg(F.sum("n_tokens"), F.sum(F.expr("if(source = 'hot', n_tokens, 0)")), F.sum(F.expr("if(lang = 'en', n_tokens, 0)"))).first()
    assert abs(hot / total - 0.1) < 0.03 and abs(en / total - 0.5) < 0.05
    odd = spark.createDataFrame([(1, None, None, None), (2, "", "a", "b"), (2, "", "a", "b")], "doc_id long, text string, source string, lang string")
    assert mix_sources(odd).count() <= 3
    assert mix_sources(docs.limit(0)).count() == 0


def test_every_source_has_a_share_of_its_own(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'the same five words here' as text", "concat('host', id % 3000) as source", "'en' as lang")
    docs = docs.union(docs.selectExpr("doc_id + 6000", "text", "'large'", "lang"))
    chances = {r.source: r.probability for r in mix_sources(docs, source=0.5, part=0.2).collect()}
    each = {p for s, p in chances.items() if s != "large"}
    assert len(chances) > 1000 and max(each) - min(each) < 1e-6
    assert abs(min(each) / chances["large"] / 3000**0.5 - 1) < 0.01  # as tokens to the power of -0.5


def test_topics_of_a_rare_language_follow_the_subject(spark, monkeypatch):
    from ledgerloom.llm import mixing

    monkeypatch.setattr(mixing, "TOPIC_SAMPLE", 50)
    rare = F.col("id") % 500 < 2
    subject = F.when(F.col("id") % 2 == 0, "piano violin concert").otherwise("goal striker penalty")
    words = F.when(rare, "ja no ei kylla mutta").otherwise("and the of with from")
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", subject, words).alias("text"), F.lit("a").alias("source"),
        F.when(rare, "fi").otherwise("en").alias("lang"), (F.col("id") % 2).alias("subject"),
    )
    got = mix_sources(docs, topics=2, part=1.0)
    assert got.count() == 4000 and got.select("subject", "topic").distinct().count() == 2


def test_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 16)).astype(np.float32)
    points[500:900] = points[7]  # one vector shared by many rows
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [None] + [1.0] * 15), (5003, [float("nan")] * 16),
             (5004, [float("inf")] * 16), (5005, []), (5010, [1.0, 2.0]), (5011, [2.0, 4.0]), (3, points[3].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as size", "2 as id")
    asked = table.where("vec_id % 20 = 0 or vec_id > 4999")
    got = {}
    for r in nearest(table, asked).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = points.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 2000, 20):
        cosines = exact @ exact[q]
        cosines[q] = -2
        best = np.lexsort((np.arange(2000), -np.round(cosines, 12)))[:5]
        hits += len(set(best.tolist()) & {v for v, _ in got[q]})
        assert all(abs(cosines[v] - s) < 1e-12 for v, s in got[q]) and len(got[q]) == 5
    assert hits / 500 > 0.95
    assert [v for v, _ in got[600]] == [7, 500, 501, 502, 503]
    assert [v for v, _ in got[5010]] == [5011] and not {5000, 5001, 5002, 5003, 5004, 5005} & set(got)
    assert nearest(table.limit(0), asked).count() == 0 and nearest(table, asked.limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_is_kept(spark):
    import corpus_pipeline

    texts = [" ".join(f"{name}{k}" for k in range(30)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (5, texts[0]), (1, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[3])]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3])], key=str)


def test_stages_keep_columns_named_like_their_own(spark):
    import corpus_pipeline

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["row", "held", "score", "predicted", "leaks", "secrets", "redacted", "component_id", "a.b"]
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(50)
    docs = docs.select("*", *(F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, source)
        assert left.columns == docs.columns, name
        rows = left.collect()
        assert rows and all(tuple(r)[5:] == tuple(f"{n} {r.doc_id}" for n in names) for r in rows), name


def test_pipeline_keeps_columns_and_clean_documents(spark):
    import corpus_pipeline

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "", "", 0)], docs.schema)
    left, counts = docs.union(odd), []
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, source).checkpoint()
        counts.append(left.count())
        assert left.columns[:5] == docs.columns, name
    assert counts == sorted(counts, reverse=True) and counts[-1] > 100
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), source).count() == 0
