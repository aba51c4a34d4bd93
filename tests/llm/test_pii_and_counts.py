import json
import os
import random
import re

from tokenizers.pre_tokenizers import ByteLevel

from foldwise.llm.pii import GIVEN, surrogate_table, with_surrogates
from foldwise.llm.token_counts import PieceCounter, byte_symbols, piece_counts, read_pieces

DOCS = "doc_id long, text string"
#: Personal data made up for the test.
TEXTS = [
    "Mail Jane.Doe@x.com or jane.doe@X.com, call +1 (377) 555-0271 or +1 377 555 0271.",
    "Mrs Jane Smith met Mr Smith and Dr. Lee Wong; Mr. John Smith too.",
    'Card 4670349892180623, 4670-3498-9218-0623; token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" from 10.20.30.40',
    "Госпожа Анна Петрова", "In 2024, version 1.2.3 had 12345 users.", None, "", "x" * 100_000 + "@",
]


def test_surrogates_keep_form_and_identity(rows):
    data = [(i, t, i) for i, t in enumerate(TEXTS)] + [(2, TEXTS[2], 2)]
    got = with_surrogates(rows(data, DOCS + ", key int"), "k").collect()
    assert len(got) == len(data) and all(r.key == r.doc_id for r in got)
    text = {r.doc_id: r.text for r in got}
    a = re.fullmatch(r"Mail (\S+@\S+) or (\S+@\S+), call \+1 \((\d{3})\) (\d{3})-(\d{4}) or \+1 (\d{3}) (\d{3}) (\d{4})\.", text[0])
    assert a[1] == a[2] != "jane.doe@x.com" and a.group(3, 4, 5) == a.group(6, 7, 8) != ("377", "555", "0271")
    b = re.fullmatch(r"Mrs (\w+) (\w+) met Mr (\w+) and Dr\. (\w+) (\w+); Mr\. (\w+) (\w+) too\.", text[1])
    assert b[2] == b[3] == b[7] != "Smith" and b[5] != b[2] and b[1] != b[6]
    c = re.fullmatch(r'Card (\d{16}), (\d{4}-\d{4}-\d{4}-\d{4}); token = "([0-9a-f]{40})" from (\d+\.\d+\.\d+\.\d+)', text[2])
    assert c[1] == c[2].replace("-", "") != "4670349892180623" and c[4] != "10.20.30.40"
    assert re.fullmatch(r"Госпожа [А-Яа-я]+ [А-Яа-я]+", text[3]) and "Петрова" not in text[3]
    assert [text[i] for i in (4, 5, 6, 7)] == TEXTS[4:8]
    again = {r.doc_id: r.text for r in with_surrogates(rows(data[::-1], DOCS + ", key int"), "k").collect()}
    assert again == text != {r.doc_id: r.text for r in with_surrogates(rows(data, DOCS + ", key int"), "other").collect()}
    assert with_surrogates(rows([], DOCS)).collect() == []


def test_keys_are_replaced_in_either_case(rows):
    # A key made up for the test.
    key = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    texts = [f'token = "{key}"', f'TOKEN = "{key.upper()}"', f"{key[:20].upper()}{key[20:]}"]
    got = {r.doc_id: r for r in with_surrogates(rows(list(enumerate(texts)), DOCS), "k").collect()}
    lower, upper = (re.fullmatch(p, got[i].text)[1] for i, p in enumerate(['token = "([0-9a-f]{40})"', 'TOKEN = "([0-9A-F]{40})"']))
    assert lower != key and upper == lower.upper() and got[2].text.lower() == lower
    assert [got[i].n_replaced for i in range(3)] == [1, 1, 1]


def test_every_mention_of_a_detected_name_is_replaced(rows):
    """The people are made up for the test."""
    texts = [
        "Mrs Jane Smith left early. Jane Smith was tired, and Smith slept. Dr Jane came, Smithson did not.",
        "Mrs Alex Kim met us.",
        "Alex was late. Mr Alex Hill met Dr Alex Hill.",
        "Jane Smith has no title here.",
    ]
    text = {r.doc_id: r.text for r in with_surrogates(rows(list(enumerate(texts)), DOCS), "k").collect()}
    a = re.fullmatch(r"Mrs (\w+) (\w+) left early\. (\w+) (\w+) was tired, and (\w+) slept\. Dr (\w+) came, Smithson did not\.", text[0])
    assert a[1] == a[3] == a[6] != "Jane" and a[2] == a[4] == a[5] != "Smith"
    b, c = re.fullmatch(r"Mrs (\w+) \w+ met us\.", text[1]), re.fullmatch(r"(\w+) was late\. Mr (\w+) \w+ met Dr (\w+) \w+\.", text[2])
    assert b[1] in GIVEN["latin", "female"].split() and c[1] in GIVEN["latin", "male"].split() and c[1] == c[2] == c[3]
    assert text[3] == texts[3]


def test_long_keys_are_replaced_whole(rows):
    # A key made up for the test.
    key = "04dbebab91ab8568" * 8
    (got,) = with_surrogates(rows([(1, f"key {key}.")], DOCS), "k").collect()
    assert re.fullmatch(r"key [0-9a-f]{128}\.", got.text) and key[:20] not in got.text and key[-20:] not in got.text


def test_crowded_draws_end_in_distinct_surrogates(rows):
    values = [("given", f"Name{i}", "latin female") for i in range(400)] + [("email", f"a@host{i}.com", "") for i in range(300)] + [("number", str(i), "") for i in range(10_000, 10_300)]
    got = surrogate_table(rows(values, "kind string, value string, trait string"), "k").collect()
    assert len(got) == len(values) == len({(r.kind, r.surrogate) for r in got})
    assert not {(r.kind, r.surrogate) for r in got} & {(k, v) for k, v, _ in values}


def greedy(word, first, later):
    at, pieces = 0, 0
    while at < len(word):
        ends = [e for e in range(len(word), at, -1) if word[at:e] in (later if at else first)]
        if not ends:
            return 1
        at, pieces = ends[0], pieces + 1
    return pieces


def test_counts_equal_greedy_matching():
    rng = random.Random(5)
    for _ in range(150):
        first, later = ({"".join(rng.choice("abc") for _ in range(rng.randrange(1, 6))) for _ in range(rng.randrange(1, 14))} for _ in range(2))
        counter = PieceCounter(first, later)
        for _ in range(60):
            word = "".join(rng.choice("abc") for _ in range(rng.randrange(0, 14)))
            assert counter.count(word) == greedy(word, first, later), (word, first, later)


def test_byte_vocabulary_splits_words_of_every_script():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"].keys()
    level, pieces = ByteLevel(add_prefix_space=False, use_regex=False), set(read_pieces(file))
    counter = PieceCounter(pieces, pieces, byte_symbols)
    for word in ["the", "tokenizers", "café", "ñandú", "текст", "λόγος", "汉字没有空格的一段文字", "x", "é", "naïve,", "🙂"]:
        (mapped, _), = level.pre_tokenize_str(word)
        at, n = 0, 0
        while at < len(mapped):
            # A piece that reaches the end of the word must be one that ends words.
            at = max(e for e in range(at + 1, len(mapped) + 1) if mapped[at:e] + "</w>" * (e == len(mapped)) in vocabulary)
            n += 1
        assert counter.count_text(word) == (1, n), word
    assert counter.count_text("汉字没有空格的一段文字")[1] > 10 and counter.count_text("the")[1] == 1


def test_counts_of_odd_rows(rows):
    pieces = ["a", "ab", "b"]
    data = [(1, "AB abb\n b", 0), (2, None, 0), (3, " ", 0), (None, "a", 0), (1, "zz a", 0), (4, "ab " * 50_000, 0)]
    got = piece_counts(rows(data, DOCS + ", n_words int"), pieces, pieces).collect()
    assert [(r.doc_id, r.n_words, r.n_pieces) for r in got] == [(1, 3, 4), (2, 0, 0), (3, 0, 0), (None, 1, 1), (1, 2, 2), (4, 50_000, 50_000)]
    assert piece_counts(rows([], DOCS), pieces, pieces).collect() == []
