from tablewright.operators.lexicon import label_with_lexicon
from tablewright.operators.profiling import value_distribution
from tablewright.operators.text_classifier import TextClassifier
from tablewright.plans.learning import train_and_predict
from tablewright.sinks.output import OutputFolder
from tests.comparison import rows

EXAMPLE_SCHEMA = "id int, text string, held_out boolean, label string"


def test_lexicon_counts_all_whole_word_matches(frame, either_join):
    terms = [
        ("good", "sentiment", "positive"),
        ("décevant", "sentiment", "negative"),
        ("acme", "entity", "ORG"),
    ]
    terms += [
        ("cost", "topic", "price"),
        ("parcel", "topic", "delivery"),
        ("le", "language", "fr"),
    ]
    texts = [
        "GOOD,good2DÉCEVANT cost cost parcel",
        "good décevant; le parcel's cost, ACME acme",
        "goods decevant",
        "",
        None,
    ]
    labelled_df = label_with_lexicon(
        frame("id int, text string", list(enumerate(texts))),
        "id",
        "text",
        frame("term string, kind string, tag string", terms),
    )
    assert rows(labelled_df) == [
        (0, "positive", 1 / 3, [], "price", ""),
        (1, "mixed", 0.0, ["acme"], "delivery", "fr"),
        *[(key, "neutral", 0.0, [], "", "") for key in (2, 3, 4)],
    ]
    assert rows(
        value_distribution(labelled_df, ["category"]), "rank_no", "label", "share"
    ) == [
        (1, "", 0.6),
        (2, "delivery", 0.2),
        (3, "price", 0.2),
    ]


def test_classifier_learns_negation_ignores_held_out_rows_and_can_be_reloaded(
    spark, frame, tmp_path
):
    labels_by_text = {
        "very good": "up",
        "not very bad": "up",
        "very bad": "down",
        "not very good": "down",
    }
    train_rows = [
        (key, text, False, label)
        for key, (text, label) in enumerate([*labels_by_text.items(), ("good", "up")])
    ]
    unseen_rows = [
        (10, "Not so good!", True, "down"),
        (11, "not so bad", True, "only held out"),
        (12, None, False, None),
    ]
    predictions_df = train_and_predict(
        frame(EXAMPLE_SCHEMA, train_rows + unseen_rows), "id", "text", tmp_path
    )
    assert rows(predictions_df.filter("id >= 10"), "id", "predicted") == [
        (10, "down"),
        (11, "up"),
        (12, "up"),
    ]

    report = OutputFolder(spark, tmp_path).report("accuracy").first()
    assert report[:3] == (5, 2, 0.5)
    reloaded_model = TextClassifier.load(spark, report.model_path)
    assert rows(
        reloaded_model.predict(frame(EXAMPLE_SCHEMA, unseen_rows), "text", "id")
    ) == [(10, "down"), (11, "up"), (12, "up")]


def test_predictions_are_null_without_training_rows(frame, tmp_path):
    predictions_df = train_and_predict(
        frame(EXAMPLE_SCHEMA, [(1, "good", True, "up"), (2, "bad", False, None)]),
        "id",
        "text",
        tmp_path,
    )
    assert rows(predictions_df, "id", "predicted") == [(1, None), (2, None)]
