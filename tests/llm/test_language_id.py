from mrrlens.llm.language_id import UNKNOWN, identify_languages, train_filters

DOCS = "doc_id long, text string, lang string, score string"
WORDS = {"en": "the house and garden with other things that were there",
         "de": "das Haus und der Garten mit anderen Dingen die dort waren",
         "el": "το σπίτι και ο κήπος με άλλα πράγματα που ήταν εκεί"}


def corpus(spark):
    """Made-up labelled texts: each language's words in changing order."""
    rows = []
    for lang, text in WORDS.items():
        words = text.split()
        rows += [(len(rows) + i, " ".join(words[i % 7:] + words[:i % 5]) + f" {i}", lang, "x") for i in range(60)]
    return spark.createDataFrame(rows, DOCS)


def test_languages_and_odd_texts(spark):
    filters = train_filters(corpus(spark))
    assert set(filters.languages) == set(WORDS)
    texts = ["Garden things!", "GARTEN Dingen", "πράγματα, κήπος", None, "", "12 ?!", "the " * 50_000, "x"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in identify_languages(docs, filters).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["en", "de", "el", UNKNOWN, UNKNOWN, UNKNOWN, "en"]
    assert got[7].lang_pred in WORDS
    assert all(0 <= r.score <= 1 for r in got.values()) and got[3].score == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, None)], DOCS)
    filters = train_filters(docs)
    assert [r.lang_pred for r in identify_languages(docs, filters).collect()] == [UNKNOWN]
    assert identify_languages(docs.limit(0), filters).collect() == []
