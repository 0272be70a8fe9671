from pyspark.sql import functions as F

from mrrlens.llm.secrets import REDACTED, find_secrets, redact

DOCS = "doc_id long, text string, source string, value string"
# All credentials, addresses and numbers here are made up for the test.
KEYS = [f"AKIA{'QWERTYUIOPASDFGH'[i:] + 'ZXCVBNM23456789L'[:i]}" for i in range(12)]
HEX = [f"{i:02x}9f8e7d6c5b4a39281706f5e4d3c2b1a0fedcba98"[:40] for i in range(12)]


def corpus():
    rows = [(i, f"some words here {k} and more words", "src", "x") for i, k in enumerate(KEYS)]
    rows += [(20 + i, f'config\npassword={h[:18]} then token = "{h}"### end', "src", None)
             for i, h in enumerate(HEX)]
    rows += [(40 + i, f"write to someone{i}@mail.example.com or call 44790012345{i:02d} today", "src", "")
             for i in range(20)]
    return rows + [(98, None, None, None), (99, "", "", ""), (97, "plain text " * 30_000, "a", "b")]


def test_secrets_are_found_and_removed(spark):
    docs = spark.createDataFrame(corpus(), DOCS)
    found = find_secrets(docs)
    secret = {r.value for r in found.filter("is_secret").collect()}
    assert secret == {*KEYS, *HEX, *(h[:18] for h in HEX)}
    cleaned = {r.doc_id: r for r in redact(docs, found).collect()}
    assert len(cleaned) == len(corpus())
    for doc, text, source, value in corpus():
        want = text
        for s in sorted(secret, key=len, reverse=True):
            want = want and want.replace(s, REDACTED)
        assert tuple(cleaned[doc]) == (doc, want, source, value)


def test_every_secret_of_a_text_without_spaces_is_found(spark):
    packed = f'{{"first":"{KEYS[0]}","second":"{KEYS[1]}","note":"none"}}'
    docs = spark.createDataFrame([*corpus(), (70, packed, "src", None)], DOCS)
    found = find_secrets(docs)
    mine = found.filter("doc = 70 and is_secret")
    assert sorted(r.value for r in mine.collect()) == sorted(KEYS[:2])
    cleaned = redact(docs, found).filter("doc_id = 70").first().text
    assert cleaned == packed.replace(KEYS[0], REDACTED).replace(KEYS[1], REDACTED)


def test_assigned_secrets_of_any_form_are_removed(spark):
    """All passwords here are made up for the test."""
    texts = {
        70: ("login password=Sommer2024 now", "login password=# now"),
        71: ('{"password": "Tr0ub4dor&3!x9"}', '{"password": "#"}'),
        72: ('passphrase = "correct horse  battery staple" and a horse', 'passphrase = "#" and a horse'),
        73: ("db_password=wintergarden, winter", "db_password=#, winter"),
        74: ('{"token":"ab!c","pwd":"summer rain"}', '{"token":"#","pwd":"#"}'),
        75: ("Here is the secret: some words and more words", None),
        76: ("The author: someone", None),
    }
    docs = spark.createDataFrame([*corpus(), *((i, t, "src", None) for i, (t, _) in texts.items())], DOCS)
    found = find_secrets(docs)
    cleaned = {r.doc_id: r.text for r in redact(docs, found).filter("doc_id between 70 and 79").collect()}
    assert cleaned == {i: (want or text).replace("#", REDACTED) for i, (text, want) in texts.items()}
    assert found.count() == found.select("doc", "place", "value").distinct().count()


def test_labelled_findings_teach_the_forest(spark):
    """Strings of one form are secret or not as the labels say."""
    labelled = spark.createDataFrame(
        [(i, 0, h, "build", "", "", float(i % 2)) for i, h in enumerate(HEX)],
        "doc long, place int, value string, before string, after string, path string, label double")
    labelled = labelled.withColumn("before", F.when(F.col("label") == 1, "secret key:").otherwise("commit"))
    docs = spark.createDataFrame([(1, f"secret key: {HEX[0]} x", "", ""), (2, f"commit {HEX[0]} x", "", "")], DOCS)
    assert {r.doc: r.is_secret for r in find_secrets(docs, labelled=labelled).collect()} == {1: True, 2: False}


def test_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    assert find_secrets(docs).collect() == []
    assert redact(docs, find_secrets(docs)).collect() == []
