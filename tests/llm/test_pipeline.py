"""The chained stages on rows that are odd in every way the operators allow for."""

import os

import corpus_pipeline
from tests.llm.test_rows import CLASHING, LONG

PROSE = "In the morning the baker opens the small shop at the corner and sells warm bread to the people who pass by on their way."


def test_all_stages_on_odd_rows(spark, sf0001, tmp_path):
    schema = CLASHING.replace(", _verdict", ", source string, lang string, _verdict")
    # Made-up documents: repeated rows and ids, nulls, blanks, and pairs that differ only in a number.
    texts = [(1, f"{PROSE} One."), (2, f"{PROSE} One."), (2, f"{LONG[:3000]} and so on."), (3, None), (4, ""), (5, " \n "), (None, PROSE[::-1]),
             (6, f"{PROSE}\nAnswer: 41"), (7, f"{PROSE[40:]} Yes.\nAnswer: 57"), (8, f"{PROSE[60:]} No."), (8, f"{PROSE[60:]} No.")]
    for docs in (texts, []):
        rows = spark.createDataFrame([(*r, *"abcdef", "s", None, "v") for r in docs], schema)
        for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, rows, sf0001)
            path = f"{tmp_path}/{len(docs)}-{number}"
            out.write.parquet(path)
            before, rows = rows, spark.read.parquet(path)
            if number < len(corpus_pipeline.STAGES) - 1:
                assert rows.columns == before.columns, name
                assert rows.count() <= before.count(), name
        assert (rows.count() > 0) == bool(docs)


def test_removers_keep_everything_that_differs(spark, sf0001):
    rows = [(1, "Answer: 41"), (2, "Answer: 57"), (3, f"{PROSE} A."), (3, f"{LONG[:2000]}"), (4, f"{PROSE} A."), (4, f"{PROSE} A.")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, sf0001)
    assert sorted(map(tuple, docs.collect())) == sorted(rows[:4])
    assert os.environ["TOKENIZER_DIR"]
