import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long, lang string, source string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None if t is None else len(t), "en", "web") for i, t in enumerate(texts)], SCHEMA)


def test_repeated_passages_are_cut_and_documents_stay(spark):
    # Texts made up for this test.
    passage = "\n".join(" ".join(f"shared{line}x{word}" for word in range(20)) for line in range(4))
    texts = [f"first opening\n{passage}\nfirst end", f"second opening\n{passage}\nsecond end", "alone", "", None]
    docs = documents(spark, texts)
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    rows = {r.doc_id: r for r in cut.collect()}
    assert cut.columns == docs.columns and len(rows) == len(texts)
    assert rows[0].text == texts[0] and rows[2].text == "alone"
    assert "shared" not in rows[1].text and "second opening" in rows[1].text and "second end" in rows[1].text
    assert rows[1].n_chars == len(rows[1].text)


def test_every_document_is_packed_whole(spark):
    texts = ["one two three", "", None, "a long text " * 2000]
    rows = corpus_pipeline.pack(spark, documents(spark, texts), "").collect()
    for doc_id in range(len(texts)):
        pieces = sorted((r.start, r.length) for r in rows if r.doc_id == doc_id)
        assert pieces[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:]))
        assert sum(pieces[-1]) == next(r.doc_tokens for r in rows if r.doc_id == doc_id)
