from corpus_pipeline import STAGES, drop_near_duplicates, run


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [first.count()]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.names == first.schema.names
        docs = docs.checkpoint()
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.6 * kept[0]
    assert kept[1] > 0.8 * kept[0] and kept[3] == kept[4]


def test_run_packs_what_is_left(spark, data_dir):
    rows = run(spark, f"{data_dir}/sf0.001")
    assert rows.count() > 0 and rows.where("length > 1024 or length < 1").count() == 0


def test_copies_with_a_changed_passage_are_dropped(spark, documents):
    words = [f"w{i}" for i in range(200)]
    rows = [" ".join(words), " ".join([*words[:90], *(f"x{i}" for i in range(17)), *words[107:]])]  # similarity 0.81
    assert [r.doc_id for r in drop_near_duplicates(spark, documents(rows), "").collect()] == [0]
