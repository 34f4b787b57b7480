"""The corpus pipeline and each of its stages, with odd rows and columns; all texts are made up."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the stages use themselves.
CLASHING = "known string, secret string, _id string, _content string, _copies string, _row string, _number string, score string"


def words(seed, number):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(number)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A small corpus: good and shouted texts, copies, a benchmark passage, an address, and null and empty texts."""
    root = tmp_path_factory.mktemp("corpus")
    passage = words(900, 40)
    texts = [words(k, 80).upper().replace(" ", "!! ") if k % 4 == 0 else words(k, 80) for k in range(160)]
    texts[1] = texts[2]
    texts[5] += " " + passage
    texts[6] += " write to a.b@mail.example.com"
    texts += [None, "", texts[7]]
    rows = [(k, text, "en", "web", None) for k, text in enumerate(texts)]
    rows += [rows[9], (None, words(901, 60), None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(0, passage), (1, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_what_each_stage_keeps_decides_the_result(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {row.doc_id for row in packed}
    shouted = {k for k in range(160) if k % 4 == 0}
    assert not kept & shouted
    assert not {2, 5, 162} & kept and {1, 3, 6, 7, 9, None} <= kept
    assert len([row for row in packed if row.doc_id == 9]) == 1


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_of_their_input(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    wide = docs.selectExpr("*", *(f"'mine' AS {column.split()[0]}" for column in CLASHING.split(", ")))
    out = stage(spark, wide, folder)
    assert out.columns == wide.columns
    rows = out.collect()
    assert rows and all(row.known == row._id == row._row == row.score == "mine" for row in rows)
    assert stage(spark, wide.limit(0), folder).count() == 0


def test_quality_statistics_are_computed_once_a_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    plan = corpus_pipeline.keep_good(spark, docs, folder)._jdf.queryExecution().optimizedPlan().toString()
    # One scan of the text for each statistic that a rule uses, however many rules use it.
    assert plan.count("regexp_extract_all") <= 8
