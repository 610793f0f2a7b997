from tidings.llm.language import corpus_languages, identify_language, train_language_model


def test_held_out_documents_get_their_language(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = corpus_languages(table).join(table.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_documents(documents, texts):
    rows = {r["doc_id"]: r for r in corpus_languages(documents).collect()}
    assert rows.keys() == texts.keys()
    for doc, text in texts.items():
        letters = any(c.isalpha() for c in text or "")
        assert (rows[doc]["lang_pred"] == "und") == (not letters)


def test_unseen_word_falls_back_to_shorter_grams(spark):
    said = [(k, "the thing there", "en") for k in range(5)] + [(9 + k, "der schach dach", "de") for k in range(5)]
    model = train_language_model(spark.createDataFrame(said, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, "schach"), (2, "schachen"), (3, "THERES"), (4, "12 !")], "doc_id long, text string")
    assert [r["lang_pred"] for r in identify_language(new, model).orderBy("doc_id").collect()] == ["de", "de", "en", "und"]


def test_no_documents(no_documents, documents):
    assert corpus_languages(no_documents).collect() == []
    model = train_language_model(no_documents)
    assert {r["lang_pred"] for r in identify_language(documents, model).collect()} == {"und"}
