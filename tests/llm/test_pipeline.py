"""The pipeline over a small made-up corpus; the insult is an invented word."""

from corpus import ODD_TEXTS, documents, rng, sentence

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, tmp_path):
    random = rng()
    clean = [" ".join(f"{w}{random.randrange(40)}" for w in sentence(random, 60).split()) for _ in range(60)]
    toxic = [text.replace(" ", " grumfling ", 9) for text in clean[:25]]
    item = sentence(random, 20)
    near = clean[30] + " one more"
    texts = [*clean, *toxic, clean[31].replace("t", "T"), near, f"{item} {sentence(random, 30)}", *ODD_TEXTS]
    docs = documents(spark, texts, lang="en", severity="own", key="own")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(60 <= i < 85)) for i in range(85)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left, gone = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, str(tmp_path))
        assert kept.columns == docs.columns
        gone.append({r.doc_id for r in left.collect()} - {r.doc_id for r in kept.collect()})
        left = kept
    odd = len(texts) - len(ODD_TEXTS)
    assert gone == [set(range(60, 85)), {31, odd}, {86}, {87}]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in left.collect()}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
