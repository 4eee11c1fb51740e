"""Token operators by exact round trips, and scans against plain regular expressions."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from demandcast.llm import packing, private_data, secret_scan, spans, token_counts, token_files
from demandcast.llm.token_ids import Encoder, encoder, tokenizer_path
from tests.llm.samples import SCHEMA, frame, rows


#: A tokenizer as its library loads it, with no setting changed.
PLAIN = Tokenizer.from_file(tokenizer_path())


def whole_ids(text: str | None, end: int) -> np.ndarray:
    return np.array([*PLAIN.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_remembered_words_give_the_tokenizers_ids():
    rng, encode = random.Random(1), encoder(tokenizer_path())
    parts = ["a", "b's", "é", " ", " ", "\n", "\t", ".", "1", "\xa0", "\x1c", "'ll", "　", "word", "漢", "<|endoftext|>"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(encode.encode(text), "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids, repr(text)


def test_only_a_texts_first_word_is_left_to_the_whole_tokenizer(monkeypatch):
    encode, asked = Encoder(tokenizer_path()), []
    whole = encode.whole
    monkeypatch.setattr(encode, "whole", lambda text: asked.append(text) or whole(text))
    text = "so that*** | 12% of.\nThe été's it's ''; x²"
    assert np.frombuffer(encode.encode(text), "<u4").tolist() == PLAIN.encode(text, add_special_tokens=False).ids
    assert asked == ["so"]


def test_packed_pieces_cover_every_document_once(spark):
    docs, pieces, sequences = rows(), collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(frame(spark, docs)).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, *_ in docs:
        ids, at = whole_ids(text, packing.END_ID), 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == 2048 or at & (at - 1) == 0


def test_packer_keeps_all_three_limits():
    rng, room = np.random.default_rng(3), packing.Room(tokens=64, segments=5, loss_tokens=30)
    packer, placed, total = packing.Packer(room, pool=16), [], 0
    for key in range(300):
        n = int(rng.integers(1, 90))
        total += n
        placed += packer.add(key, np.arange(n, dtype=np.uint32), rng.random(n) < 0.4)
    placed += packer.finish()
    used = collections.defaultdict(lambda: [0, 0, 0])
    for _, _, ids, _, sequence, _, loss in placed:
        used[sequence] = [a + b for a, b in zip(used[sequence], (len(ids), 1, loss))]
    assert sum(u[0] for u in used.values()) == total
    assert all(u[0] <= 64 and u[1] <= 5 and u[2] <= 30 for u in used.values())


def test_conversations_are_packed_with_loss_on_answers_only(spark):
    # Made-up turns.
    talks = [(i, [("user", f"what is {i} and more " * (i % 7)), ("assistant", f"it is {i} " * (i % 5 + 1))]) for i in range(80)]
    talks += [(80, None), (81, []), (82, [("assistant", None), ("user", "thanks")])]
    table = spark.createDataFrame(talks, "doc_id long, talk array<struct<role: string, text: string>>").coalesce(1)
    room = packing.Room(tokens=128, segments=16, loss_tokens=40)
    loss, used, lengths = collections.Counter(), collections.Counter(), collections.Counter()
    for r in packing.pack_documents(table, room=room, turns="talk").collect():
        loss[r.doc_id] += r.loss_tokens
        used[r.sequence_id] += r.loss_tokens
        lengths[r.doc_id] += r.length
    for doc_id, turns in talks:
        sizes = [(role, len(whole_ids(text, packing.END_ID)) - 1) for role, text in turns or []]
        assert lengths[doc_id] == sum(n for _, n in sizes) + 1
        assert loss[doc_id] == sum(n for role, n in sizes if role == "assistant") + bool(sizes and sizes[-1][0] == "assistant")
    assert max(used.values()) <= 40


def test_token_files_round_trip(spark):
    docs, at = rows(), 0
    docs.append((len(docs), "spelled <|endoftext|> out", "", "", "", "", ""))
    files = token_files.write_token_files(frame(spark, docs), length=128)
    found = sorted(token_files.read_documents(files).collect(), key=lambda r: r.start)
    for r, (doc_id, text, *_) in zip(found, docs, strict=True):
        ids = whole_ids(text, token_files.END_ID)
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, at, len(ids), zlib.crc32(ids))
        at += len(ids)
    table = token_files.open_sequences(found[0].path.removeprefix("file:"))
    assert table.schema == token_files.schema(128)
    assert table["ids"][0].as_py()[:5] == whole_ids(docs[0][1], token_files.END_ID)[:5].tolist()


def test_piece_counts_equal_greedy_matching():
    def greedy(word, first, later):
        at = count = 0
        while at < len(word):
            pieces = later if at else first
            stop = next((stop for stop in range(len(word), at, -1) if word[at:stop] in pieces), None)
            if stop is None:
                return 1
            at, count = stop, count + 1
        return count

    rng = random.Random(2)
    text = lambda most: "".join(rng.choice("abc") for _ in range(rng.randint(1, most)))
    for _ in range(1000):
        first, later = ({text(5) for _ in range(rng.randint(1, 8))} for _ in range(2))
        counter = token_counts.PieceCounter(first, later)
        for word in [text(9) for _ in range(8)]:
            assert counter.count(word) == greedy(word, first, later)


def test_secret_forms_equal_plain_expressions():
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    # Made-up fragments that combine into things that look like credentials.
    parts = ["password", "Token", "toKen", "api_key", "apiKEY", ":", "=", " ", '"', "abc", "abcdef0123456789", "AKIA", "ABCDEFGH12345678", "/", "é"]
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secret_scan.usual_forms(text) == want, text


def test_random_strings_are_told_from_words_and_digests(spark):
    # Made-up strings, not credentials.
    texts = ["see Xq7Rz2Lk9Vb4Nw8Jt3Hd6 here", "an internationalizationFrameworkConfiguration", "md5 d41d8cd98f00b204e9800998ecf8427e", None]
    table = [(i, text, "", "", "", "", "") for i, text in enumerate(texts)]
    got = {r.doc_id: r.spans for r in secret_scan.find_secrets(frame(spark, table)).collect()}
    assert got == {0: "random:4:25", 1: "", 2: "hex:4:36", 3: ""}


@pytest.mark.parametrize("text, kind, span", [  # made-up people and numbers
    ("write to jane.doe [at] example [dot] com now", "email", "jane.doe [at] example [dot] com"),
    ("mail jane at example dot com please", "email", "jane at example dot com"),
    ("jаne@exаmple.com", "email", "jаne@exаmple.com"),
    ("call plus one five five five one two three four five six seven today", "phone", "plus one five five five one two three four five six seven"),
    ("at 10 (dot) 1 (dot) 2 (dot) 3", "ip", "10 (dot) 1 (dot) 2 (dot) 3"),
    ("mail john.doe (AT) example.com", "email", "john.doe (AT) example.com"),
    ("mail john.doe[ at ]example.com", "email", "john.doe[ at ]example.com"),
    ("mail john.doe {at} example.com", "email", "john.doe {at} example.com"),
    ("mail john.doe<at>example.com", "email", "john.doe<at>example.com"),
    ("mail john.doe (arroba) example.com", "email", "john.doe (arroba) example.com"),
    ("host 192[.]168[.]1[.]20 one", "ip", "192[.]168[.]1[.]20"),
    ("one 192[.]168[.]1[.]20", "ip", "192[.]168[.]1[.]20"),
    ("call one 5 5 5 0 1 2 3 4 eight now", "phone", "one 5 5 5 0 1 2 3 4 eight"),
    ('call "one 5 5 5 0 1 2 3 4 8"', "phone", "one 5 5 5 0 1 2 3 4 8"),
    ("call 5 5 5 one 2 3 4 5 6 7", "phone", "5 5 5 one 2 3 4 5 6 7"),
    *((f"mail jane at example dot {name} please", "email", f"jane at example dot {name}") for name in "ca au pl br jp se biz co museum".split()),
    ("mail jane at example dot co dot in please", "email", "jane at example dot co dot in"),
    ("escribe a jane arroba example punto me hoy", "email", "jane arroba example punto me"),
    ("mail jane dot doe at example dot com", "email", "jane dot doe at example dot com"),
    ("mail jane dot m dot doe (at) example.com", "email", "jane dot m dot doe (at) example.com"),
    ("contact point jane at example dot com", "email", "jane at example dot com"),
    ("mail jane@example dot com point taken", "email", "jane@example dot com"),
])
def test_disguised_data_is_found_in_the_source(text, kind, span):
    base, more = private_data.find(text)
    assert base == [] and [(k, text[s:e]) for k, s, e in more] == [(kind, span)]


@pytest.mark.parametrize("text, part, whole", [  # made-up people and numbers
    ("mail jаne@example.com now", "ne@example.com", "jаne@example.com"),
    ("mail jane dot doe@example.com now", "doe@example.com", "jane dot doe@example.com"),
    ("mail jane@mail.example dot com now", "jane@mail.example", "jane@mail.example dot com"),
    ("call +1 555 123 456 seven now", "+1 555 123 456", "+1 555 123 456 seven"),
])
def test_a_disguised_span_that_reaches_beyond_a_plain_one_is_added(text, part, whole):
    base, more = private_data.find(text)
    assert [text[s:e] for _, s, e in base] == [part] and [text[s:e] for _, s, e in more] == [whole]


def test_plain_data_is_listed_once():
    text = "Contact point jane@example.com; jаr (at) 10.1.2.3, +1 555 123 4567."
    assert [k for k, *_ in private_data.find(text)[0]] == ["email", "ip", "phone"] and private_data.find(text)[1] == []


def test_clean_prose_has_no_private_data():
    for text in ("We met at noon. The dot is small; one, two, three.", "un un un un un un un un un un un", "", "part one 2019-03-04 12:30:15", "one (1) or two [2]",
                 "Water at boiling point in a pot; we left at that point it was late.", "版本 3.2 at 10:30"):
        assert private_data.find(text) == ([], [])


def test_scans_and_counts_take_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for job in (secret_scan.find_secrets, private_data.find_private_data, token_counts.count_tokens, packing.pack_documents):
        assert job(empty).count() == 0
    assert token_files.read_documents(token_files.write_token_files(empty)).count() == 0


def test_located_spans_equal_comparing_each_with_each():
    rng = random.Random(8)
    made = lambda n: [(rng.choice(private_data.KINDS), start, start + rng.randint(1, 12)) for start in (rng.randint(0, 150) for _ in range(n))]
    for _ in range(200):
        found, others = made(12), made(rng.randint(0, 12))
        meets = lambda a: [o for o in others if a[1] < o[2] and o[1] < a[2]]
        assert spans.apart(found, others) == [a for a in found if not meets(a)]
        assert private_data.beyond(found, others) == [
            a for a in found if a not in others and (not meets(a) or any(k == a[0] and a[1] <= s and e <= a[2] for k, s, e in meets(a)))]


def test_plain_private_data_equals_plain_expressions(spark):
    """The texts are made up from fragments of addresses and numbers."""
    rng = random.Random(9)
    parts = ["a", "jo", "@", ".", "-", " ", "+", "(", ")", "1", "49", "255", "256", "4111 1111 1111 1111", "10.0.0.7", "x.org", "é"]
    texts = [None, "", "jane@example.org " * 20_000, *("".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(1500))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and private_data.luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    table = [(i, text, "s", "n", "r", "d", "c") for i, text in enumerate(texts)]
    found = {r.doc_id: r for r in private_data.find_private_data(frame(spark, table + table[:3])).collect()}
    for i, text in enumerate(texts):
        want = [(kind, *m.span()) for kind, (form, holds) in forms.items() for m in re.finditer(form, text or "") if holds(m)]
        assert found[i].base_sha256 == hashlib.sha256(spans.listed(want, private_data.KINDS).encode()).hexdigest()
        assert [found[i][f"n_{kind}"] for kind in forms] == [sum(k == kind for k, _, _ in want) for kind in forms]
