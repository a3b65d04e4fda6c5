"""The corpus pipeline's result."""

import os

import numpy as np

import corpus_pipeline
from buyline.llm.packing import load_encoding
from buyline.llm.queries import RANKS_FILE


def test_last_stage_gives_the_training_sequences(spark):
    texts = ["one two three", "word " * 3000, "née"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, pack = corpus_pipeline.STAGES[-1]
    rows = sorted(pack(spark, docs, "unused").collect(), key=lambda r: (r.sequence_id, r.offset))
    stream = np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist()
    encoding = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    want = [[*encoding.encode_ordinary(t), 1] for t in texts]
    assert len(stream) == sum(map(len, want))
    order = [r.doc_id for r in rows if r.start == 0]
    assert stream == [i for doc in order for i in want[doc]]


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def test_toxic_documents_go_and_clean_ones_stay(spark, tmp_path):
    """Made-up texts: a fifth holds an invented insult."""
    texts = [f"plain words number{i % 7} here" + (" vilething" if i % 5 == 0 else "") for i in range(500)]
    docs = documents(spark, [*texts, None, ""])
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = stage("toxicity")(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i in range(502) if i % 5 or i >= 500}


def test_repeated_lines_go_and_lengths_follow(spark):
    shared = "first shared line\nsecond shared line"
    docs = documents(spark, [f"a\n{shared}", f"{shared}\nown end", None])
    left = {r.doc_id: r for r in stage("line dedup")(spark, docs, "unused").collect()}
    assert left[0].text == f"a\n{shared}" and (left[1].text, left[1].n_chars) == ("own end", 7) and left[2].text is None


def test_one_of_each_group_stays_with_all_columns(spark):
    text = " ".join(f"w{i}" for i in range(300))
    docs = documents(spark, ["quite another text with its own words", text, text, text.upper()])
    left = stage("near-duplicates")(spark, docs, "unused")
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [0, 1]


def test_all_stages_in_order(spark, small_dir):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "line dedup", "near-duplicates", "mixing", "packing"]
    rows = corpus_pipeline.run(spark, small_dir).collect()
    kept = {r.doc_id for r in rows}
    assert kept <= {r.doc_id for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").collect()} and len(kept) > 50
    assert all(len(r.ids) == 4 * r.length for r in rows)
    assert sum(r.length for r in rows) > 2048 * max(r.sequence_id for r in rows)
