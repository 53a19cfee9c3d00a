import pytest

from tallyhouse.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
    train_language_model,
)
from tallyhouse.llm.tables import in_fold, read_corpus_table
from tests.llm.corpus import DOCUMENTS, given, table

EVIDENCE = "doc_id bigint, text string, declared string, host string"
# Two synthetic languages that have one word in common.
AA = "kala mako kama"
BB = "zuri ziru ruzi"
EITHER = "tot"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, f"{AA} {EITHER}", "aa"), (2, f"{BB} {EITHER}", "bb")]
    rows += [(3, "qqq", None), (4, None, "cc")]
    return train_language_model(table(spark, DOCUMENTS, rows))


def test_identifies_language_of_held_out_documents_and_pages(spark, corpus):
    documents = read_corpus_table(spark, corpus, "documents")
    trained_model = train_language_model(documents.filter(~in_fold(0, 3)))
    page_evidence = extract_page_evidence(read_corpus_table(spark, corpus, "pages"))
    evidence = extract_document_evidence(documents.filter(in_fold(0, 3))).unionByName(
        page_evidence, True
    )
    predictions = identify_languages(
        evidence, trained_model, ["doc_id", "page_id"]
    ).collect()
    labels = {(row["doc_id"], None): row["lang"] for row in given(corpus, "documents")}
    labels |= {
        (None, row["page_id"]): row["url"].split("/")[3]
        for row in given(corpus, "pages")
    }
    assert sum(
        row.accepted and row.language == labels[row[:2]] for row in predictions
    ) > 0.98 * len(predictions)


def test_declared_language_and_host_only_resolve_ambiguous_text(spark, model):
    unambiguous_rows = [(0, AA, "aa", f"site{n}.example.aa") for n in range(90)]
    unambiguous_rows += [(0, BB, "bb", f"site{n}.co.bb") for n in range(30)]
    unambiguous_rows += [
        (0, BB, "bb", host) for host in ("odd.example.aa", "www.abroad.aa")
    ] * 30
    cases = {
        (1, EITHER, "bb", None): "bb",
        (2, EITHER, "aa", None): "aa",
        (3, EITHER, None, "new.co.bb"): "bb",
        (4, EITHER, None, "new.example.aa"): "aa",
        (5, EITHER, None, "odd.example.aa"): "bb",
        (6, EITHER, None, "new.abroad.aa"): "bb",
        (7, AA, "bb", "odd.example.aa"): "aa",
    }
    predictions = identify_languages(
        table(spark, EVIDENCE, [*unambiguous_rows, *cases]), model
    )
    predictions = predictions.filter("doc_id > 0 AND accepted")["doc_id", "language"]
    assert dict(predictions.collect()) == {
        case[0]: language for case, language in cases.items()
    }


def test_handles_edge_case_rows(spark, model):
    texts = [None, "", "12 !!", "совсем другой язык", EITHER, f"{BB} " * 90_000]
    rows = [*enumerate(texts), (None, AA), (None, AA), (9, BB)]
    predictions = (
        identify_languages(table(spark, EVIDENCE, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    languages = [row.language if row.accepted else None for row in predictions]
    assert languages == ["aa", "aa", None, None, None, None, None, "bb", "bb"]
    assert [row[1:3] for row in predictions[2:6]] == [("und", 0)] * 3 + [
        ("und", pytest.approx(1))
    ]


def test_extracts_page_text_declared_language_and_host(spark):
    rows = [
        (
            1,
            "HTTP://me@Shop.Example.DE:80/a",
            "<HTML Lang='de-AT'><script>a<b</script>x&amp;<p>y",
        ),
        (
            2,
            "example.org/x",
            '<meta http-equiv="Content-Language" content="fr">z<!-- never closed',
        ),
        (3, None, None),
    ]
    result = extract_page_evidence(
        table(spark, "page_id bigint, url string, html string", rows)
    ).collect()
    assert [((row.text or "").split(), *row[2:]) for row in sorted(result)] == [
        (["x", "y"], "de", "shop.example.de"),
        (["z"], "fr", "example.org"),
        ([], None, None),
    ]


def test_handles_empty_inputs(spark, model):
    assert identify_languages(table(spark, EVIDENCE, []), model).isEmpty()
    empty_model = train_language_model(table(spark, DOCUMENTS, []))
    predictions = identify_languages(
        table(spark, EVIDENCE, [(1, AA, "aa", "a.b")]), empty_model
    )
    assert predictions.collect() == [(1, "und", 1.0, False)]
