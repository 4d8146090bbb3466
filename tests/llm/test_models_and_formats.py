"""Learned operators on held-out rows, searches on planted rows, formatting by round trip; all texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from repsales.llm import chat, decontaminate, language, mixing, quality, secrets

TEMPLATE_LIKE = [None, "", r"\### Assistant: </turn> ok", "#####", "<</turn>", "a\\", "</turn>\n### user: x", "é: b"]


def test_conversations_read_back(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for r in ("user", "assistant", "a: b", None) for t in TEMPLATE_LIKE)]
    pieces = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("turn").collect()
    for (_, _, role, text), row in zip(rows, pieces, strict=True):
        assert chat.read_piece(row["piece"]) == (role or "", text or "")
        assert row["piece"].count("### ") == 1 and row["piece"].count("</turn>") == 1
        learned = chat.unescape(row["piece"][row["loss_start"] : row["loss_end"]])
        assert learned == ((text or "") if role == "assistant" else "")


def test_layouts_give_the_same_turns(spark):
    tables = [
        spark.sql("select 1L conv_id, 'Hi' prompt, 'Yes' response, 0 extra"),
        spark.sql("select 1L conv_id, array(named_struct('from', 'human', 'value', 'Hi'), named_struct('from', 'gpt', 'value', 'Yes')) conversations"),
        spark.sql("select 1L conv_id, 'Hi' instruction, '' input, 'Yes' output"),
    ]
    for table in tables:
        assert [tuple(r) for r in chat.canonical_turns(table).orderBy("turn").collect()] == [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")]
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.sql("select 1 a"))


def test_items_are_found_up_to_a_fifth_of_edits(documents, spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 11)))
    item, filler = " ".join(word() for _ in range(40)), lambda n: " ".join(word() for _ in range(n))
    changed = item.split()
    changed[5], changed[20] = "xx", "yyyy"
    rows = [(1, f"{filler(50)}\n{item.upper()} {filler(9)}"), (2, f"{filler(8)} {' '.join(changed)}"), (3, filler(300)), (4, None), (5, ""), (6, item[: len(item) // 2])]
    items = spark.createDataFrame([(10, item), (11, None), (12, " "), (13, item)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.contaminated(documents(rows), items).collect()}
    assert set(found) == {(1, 10), (1, 13), (2, 10), (2, 13)} and found[1, 10] == 0 < found[2, 10]
    assert decontaminate.contaminated(documents(rows), items.limit(0)).count() == 0


def _with_edits(text, rate, rng):
    """A copy with letters replaced, added and dropped all over it, up to the rate."""
    letters = list(text)
    for i in rng.sample(range(len(letters)), int(rate * len(letters))):
        letters[i] = rng.choice([rng.choice("abcdefghijklmnop"), rng.choice("abcdefghijklmnop"), "", letters[i] + rng.choice("abcdefgh")])
    return "".join(letters)


@pytest.mark.parametrize("size", [90, 170, 400])
def test_copies_with_edits_everywhere_are_found_at_every_rate(documents, spark, size):
    """All copies within the limit count, as an exact comparison with every text says."""
    rng = random.Random(size)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n // 6 + 2))[:n].strip()
    items = {i: text(size) for i in range(20)}
    table = spark.createDataFrame([*items.items()], "item_id long, text string")
    for rate in (0.05, 0.1, 0.15, 0.2):
        copies = {i: f"{text(300)}{_with_edits(items[i % 20], rate, rng)} {text(200)}" for i in range(100)}
        expected = {(i, i % 20): e for i, t in copies.items() if (e := decontaminate.edits_within(items[i % 20], t)) <= 0.2 * len(items[i % 20])}
        found = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontaminate.contaminated(documents([*copies.items()]), table).collect()}
        assert len(expected) > 90 and set(found) <= set(expected)
        assert len(found) >= 0.9 * len(expected), (size, rate, len(found), len(expected))


def test_a_very_long_item_takes_little_memory(documents, spark):
    rng = random.Random(9)
    long = " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(3000))
    items = spark.createDataFrame([(1, long), (2, long[:60])], "item_id long, text string")
    found = decontaminate.contaminated(documents([(1, f"start {long} end"), (2, long[:5000]), (3, "none of it")]), items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 1), (1, 2), (2, 2)}


def test_language_of_held_out_texts(spark):
    words = {"xx": ["kala", "meri", "talo", "vesi", "puu"], "yy": ["strom", "brod", "zrak", "hlad", "krv"]}
    rng = random.Random(1)
    text = lambda lang: " ".join(rng.choices(words[lang], k=30))
    schema = "doc_id long, text string, lang string"
    model = language.learn_languages(spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 30)] + [(99, None, "xx")], schema))
    rows = [(0, text("xx"), None), (1, text("yy").upper(), None), (2, None, None), (3, "12 34", None)]
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(spark.createDataFrame(rows, schema), model).collect()}
    assert found == {0: "xx", 1: "yy", 2: "und", 3: "und"}
    assert language.learn_languages(spark.createDataFrame([], schema)).languages == []


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((4000, len(quality.FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_quality_drops_shouting(documents, spark):
    rng = random.Random(5)
    good = lambda: " ".join(rng.choices(["the", "house", "was", "sold", "again", "in", "spring"], k=40)).capitalize() + "."
    texts = [good() if i % 2 else good().upper().replace(" ", "!! ") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.keep_good(documents(list(enumerate(texts))), labels).collect()}
    assert kept == set(range(1, 200, 2))


def test_secrets_by_form_and_by_looks(documents):
    rng = random.Random(8)
    value = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    rows = [(i, f"é password = '{value()}' then internationalisation everywhere") for i in range(40)]
    rows += [(100, None), (101, ""), (102, "secret:token:abcdefgh"), (103, "key QX7Z81K4W9P2M5T3RB6 here")]
    found = [tuple(r) for r in secrets.find_secrets(documents(rows)).select("doc_id", "kind", "start", "end").collect()]
    assert {k for d, k, *_ in found if d == 0} == {"assign", "hex", "random"} and (0, "assign", 2, 46) in found
    assert not [f for f in found if f[0] in (100, 101, 102)]


def test_rates_meet_the_targets(documents, spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(["plain", "house", "tree"] + ["idiot"] * (i % 3 == 0), k=50))) for i in range(300)] + [(900, None)]
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    result = mixing.mix_to_targets(documents(rows), labels, {"clean": 0.5, "toxic": 0.5}).collect()
    total = sum(r["mix_tokens"] for r in result)
    toxic = sum(r["mix_tokens"] * r["mix_rate"] * r["mix_domains"]["toxic"] for r in result)
    assert toxic / total == pytest.approx(0.5, abs=1e-3) and min(r["mix_rate"] for r in result) >= 0
    assert mixing.mix_to_targets(documents([]), labels).count() == 0


def test_rates_come_as_near_as_they_can(spark):
    """Every document is toxic to a third at least, so a tenth is out of reach; the nearest point is known."""
    measured = spark.sql("select 50 mix_tokens, array(2 / 3D, 1 / 3D) mix_domains from range(200) union all select 50, array(0.1D, 0.9D) from range(100)")
    _, reached = mixing.fit_rates(measured, [13500.0, 1500.0])
    least = (13500 * 2 / 3 + 1500 / 3) / (5 / 9)
    assert reached == pytest.approx([least * 2 / 3, least / 3], rel=1e-2)


def _base_spans(text):
    """Matches of the three patterns, by Python's own regular expressions."""
    patterns = {"assign": secrets.ASSIGNED, "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least = {"assign": 6, "access": 20, "hex": 24}
    spans = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text or "")
             if len(m[2] if kind == "assign" else m[0]) >= least[kind]]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def test_secrets_match_plain_patterns_with_or_without_an_id(documents):
    """All keys and passwords are made up for the test."""
    key = "AKIA" + "Q7" * 9
    texts = [None, "", "é password=hunter22 x", f"{key} api_key: 'abc123' {'0a1b' * 7}", "token=abc", "secret = AKIA" + "Z" * 20, "deadbeef" * 4 + " passwd:x.y-z_1"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[3]), (None, None), (3, texts[2])]
    found = sorted((str(r["doc_id"]), r["base_sha256"]) for r in secrets.secrets_by_document(documents(rows)).collect())
    assert found == sorted((str(i), hashlib.sha256(_base_spans(t).encode()).hexdigest()) for i, t in rows)
    assert secrets.secrets_by_document(documents([])).isEmpty()


def test_dates_and_paths_do_not_look_random(documents):
    """All keys are made up for the test."""
    rng = random.Random(3)
    random_key = lambda: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=30))
    texts = [f"token={random_key()} on 20{i % 30:02}-0{i % 9 + 1}-15-10-30-0{i % 10} in /usr/share/common/files{'x' * (i % 5)}" for i in range(200)]
    hidden = random_key()
    rows = [*enumerate(texts), (500, "2024-01-15-10-30-00"), (501, "0044-20-7946-0958-11"), (502, "usr/local/share/doc"), (503, f"see {hidden}")]
    spans = {r["doc_id"]: r["spans"] for r in secrets.secrets_by_document(documents(rows)).collect()}
    assert [spans[i] for i in (500, 501, 502, 503)] == ["", "", "", "random:4:34"]


def test_a_script_that_few_samples_use_keeps_its_letters(spark):
    rng = random.Random(8)
    alphabets = {"aa": "".join(map(chr, range(97, 123))), "bb": "".join(map(chr, range(0x430, 0x450))), "cc": "".join(map(chr, range(0x5D0, 0x5EB)))}
    text = lambda lang: " ".join("".join(rng.choices(alphabets[lang], k=5)) for _ in range(12))
    schema = "doc_id long, text string, lang string"
    learned = [(i, text(lang), lang) for i, lang in enumerate(["aa"] * 80 + ["bb"] * 80 + ["cc"] * 2)]
    model = language.learn_languages(spark.createDataFrame(learned, schema))
    rows = [(i, text(lang), lang) for i, lang in enumerate(alphabets)]
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(spark.createDataFrame(rows, schema), model).collect()}
    assert found == {i: lang for i, _, lang in rows}
    assert len(np.unique(model.symbol[model.symbol > 0])) == np.count_nonzero(model.symbol)


def test_targets_out_of_reach_give_a_warning(documents, spark):
    rows = [(i, "good words here " * 5) for i in range(40)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    with pytest.warns(UserWarning, match="targets"):
        mixing.mix_to_targets(documents(rows), labels, {"toxic": 1.0}).count()
