import random
import time
from tests.llm.rows import prose
from tillroll.llm import passages, quality, secrets, texts, webpages

OWN = "doc_id long, text string, kept string, n_words string, row string, items string, spans string"


def own_columns(spark, rows):
    """Documents whose own columns are called like those that operators add."""
    return spark.createDataFrame([(i, t, f"kept {i}", f"n {i}", f"row {i}", f"items {i}", "s") for i, t in rows], OWN)


def test_filters_leave_columns_of_any_name_as_they_are(spark):
    rows = [(k, prose(k, 80)) for k in range(40)]
    bad = [(100 + k, "### " + " $$$ ".join(prose(k, 80).split())) for k in range(40)]
    labels = spark.createDataFrame([(k, 1) for k in range(40)] + [(100 + k, 0) for k in range(40)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, prose(3, 12))], "item_id long, text string")
    docs = own_columns(spark, rows + bad)
    given = {r.doc_id: r for r in docs.collect()}
    good = quality.keep_good_documents(docs, labels).collect()
    assert {r.doc_id: r for r in good} == {k: given[k] for k in range(40)}
    clean = passages.drop_contaminated(docs.where("doc_id < 40"), items).collect()
    assert {r.doc_id: r for r in clean} == {k: given[k] for k in range(40) if k != 3}


def test_samples_never_round_to_nothing():
    all_values = texts.share_of(1, 1)
    for count in (10 ** 6, 50 * 10 ** 9, 10 ** 14):
        wanted = texts.share_of(6000, count) / all_values * count
        assert 5999 < wanted < 6001
    assert texts.share_of(10, 5) == all_values


def seconds(call, text):
    start = time.process_time()
    call(text)
    return time.process_time() - start


def test_long_texts_take_time_in_proportion():
    draw = random.Random(4)
    line = lambda: "%032x  file%d.bin xq7Tz0LkP3vR9sWb2NfYh8Jd\n" % (draw.getrandbits(128), draw.randrange(10 ** 6))
    models = secrets.fit_character_models(secrets.labelled_tokens(["name", "value"], size=500))
    sums = "".join(line() for _ in range(80_000))  # checksums made up for the test, 5 MB
    page = "<div>text <b>bold <li>" * 200_000
    model = webpages.ContentModel({}, {"": (0.5, 0.5)})
    for call, text in ((lambda t: secrets.find_secrets(t, models), sums), (model.extract, page)):
        part = seconds(call, text[:len(text) // 4])
        assert seconds(call, text) < 10 * part + 1
