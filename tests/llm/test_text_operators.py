"""Text operators on small made-up rows, against plain Python versions of the same rules."""

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from starwright.llm import bpe, chat, decontaminate, language, likelihood, minhash, personal, pieces, quality, toxicity
from starwright.llm.common import drawn

BASE = " ".join(f"w{i}" for i in range(200))
ODD = [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "One  TWO"), (6, BASE), (6, BASE), (7, BASE + " more"), (None, "alone")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, blanks, repeated rows and keys, and a column with the name of a result."""
    return spark.createDataFrame([(i, t, "x") for i, t in ODD], "doc_id long, text string, n_words string").coalesce(2)


@pytest.fixture(scope="module")
def encoder():
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.load_ranks(), special_tokens={})


@pytest.mark.parametrize("text", ["", "a", "ab" * 900 + "  é\n\n1 " * 300, "x" * 5000, " " * 3000 + "end", "it's 12 o'clock... " * 200])
def test_chunks_encode_like_the_whole_text(text, encoder):
    codec = bpe.Codec(bpe.load_ranks(), chunk=500, overlap=50)
    assert "".join(bpe.pieces(text, 500, 50)) == text
    assert codec.encode(text) == encoder.encode_ordinary(text)
    assert codec.decode(codec.encode(text)) == text.encode()


def test_cuts_at_every_offset_of_mixed_white_space(encoder):
    text = "word,\n\n  next \t\n\n 12\x1c!  \u3000\u3000end\r\n\r\n'll  go\n \nx" * 12
    whole = encoder.encode_ordinary(text)
    ranks = bpe.load_ranks()
    for chunk in range(20, 120):
        assert bpe.Codec(ranks, chunk, 15).encode(text) == whole


def test_token_ids_of_odd_rows(odd_docs):
    ranks = bpe.load_ranks()
    decoded = bpe.decode(bpe.encode(odd_docs, ranks), ranks).collect()
    assert sorted(bytes(r.decoded).decode() for r in decoded) == sorted(t or "" for _, t in ODD)


def test_decoding_slices_nulls_and_unknown_ids():
    codec = bpe.Codec({b"a": 0, b"bc": 2})
    ids = pa.array([[2], [0, 2, 0], None, [], [2, 2]], pa.list_(pa.int32()))
    assert codec.decode_lists(ids.slice(1)).to_pylist() == [b"abca", b"", b"", b"bcbc"]
    assert codec.decode_lists(ids.slice(0, 0)).to_pylist() == []
    with pytest.raises(ValueError, match="no token"):
        codec.decode([1])


def test_near_duplicates_of_odd_rows(odd_docs):
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(odd_docs).collect()), key=str)
    assert got == sorted(
        [(0, 1, None, True), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False),
         (6, 196, 6, True), (6, 196, 6, True), (7, 197, 6, False)], key=str)


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 21), (21, 20)], "a long, b long")
    assert {tuple(r) for r in minhash.components(edges).collect()} == {(i, 0) for i in range(10)} | {(20, 20), (21, 20)}


def test_longest_matches(spark, odd_docs):
    items = spark.createDataFrame([(1, " ".join(f"W{i}," for i in range(50, 75))), (2, "one two"), (3, None), (4, "!")], "item_id long, text string")
    found = decontaminate.longest_matches(odd_docs, items).select("doc_id", "n_words", "matches", decontaminate.words_hit(F.col("matches")).alias("hit"))
    rows = {r.doc_id: r for r in found.collect()}
    assert [tuple(m) for m in rows[6].matches] == [("1", 0, 50, 25)] and rows[6].hit == 25
    assert rows[4].hit == rows[5].hit == 2 and rows[1].n_words == rows[2].hit == 0


def test_quality_measures(spark):
    text = "a b c d e f\nx # y\na b c d e f\nx # y\n\n"
    m = spark.createDataFrame([(text,), (None,)], "text string").select(quality.measures(F.col("text")).alias("m")).collect()
    assert (m[0].m.words.n, m[0].m.words.repeated, m[0].m.lines.repeated, m[0].m.n_symbols) == (18, 18, 2, 2)
    assert m[1].m.words.n == m[1].m.lines.n == 0


def test_binomial_tail(spark):
    cases = [(0, 10), (3, 400), (15, 2000), (900, 100_000)]
    df = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p"))
    for k, n, p in df.collect():
        logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.01) + (n - i) * math.log(0.99) for i in range(k + 1)]
        assert p == pytest.approx(sum(map(math.exp, logs)), rel=1e-6)


def test_personal_data_is_found_and_redacted(spark):
    # Addresses and numbers made up for the test; the second card number has a wrong check digit.
    text = "é me@mail.example.com, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111, 4111111111111112 +1 (555) 010-9999"
    nobody = personal.Judge([], {})
    t = F.col("text")
    df = spark.createDataFrame([(text,), (None,), ("9" * 50_000,)], "text string")
    rows = df.select(personal.redacted(t, personal.spans(t, nobody)).alias("clean")).collect()
    assert rows[0].clean == "é [EMAIL], [IP] or 10.0.0.256; [CARD], 4111111111111112 [PHONE]"
    assert rows[1].clean is None and rows[2].clean == "9" * 50_000


@pytest.fixture(scope="module")
def rare_numbers(spark):
    """A large table of empty texts in which few texts, made up for the test, hold a phone number."""
    numbers = spark.range(400).select(F.format_string("call +49 30 %07d now", F.col("id") + 1_000_000).alias("text"))
    # texts that a sample of 40,000 documents by their hash would miss
    rare = numbers.where(~drawn(F.col("text"), 0.25))
    others = spark.range(400).select(F.format_string("order 49 30 %07d now", F.col("id") + 1_000_000).alias("text"))
    texts = rare.unionByName(others).unionByName(spark.range(160_000).select(F.lit("").alias("text")))
    return texts.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.length("text").alias("n_chars"))


def test_personal_data_is_learned_from_all_documents(rare_numbers):
    judge = personal.fit(rare_numbers)
    assert judge.trees and "phone" in judge.thresholds


def test_thresholds_are_set_on_all_documents(spark):
    # Numbers made up for the test that look alike without their plus signs; in a quarter of the texts all have one.
    numbered = spark.range(400).select(F.format_string("49 30 %07d now", F.col("id") + 1_000_000).alias("number"))
    signed = numbered.select(F.concat(F.lit("call +"), "number").alias("text"))
    plain = numbered.select(F.concat(F.lit("call "), "number").alias("text")).where(F.crc32("text") % 4 > 1)
    judge = personal.fit(signed.unionByName(plain))
    assert judge.trees and "phone" not in judge.thresholds


def test_redaction_learns_from_all_documents(spark, rare_numbers):
    # a number without its plus sign, made up for the test; its text is not in the part that sets the threshold
    text = next(t for t in (f"call 49 30 {n} now" for n in range(5550100, 5550200)) if crc32(t.encode()) % 4)
    docs = rare_numbers.unionByName(spark.createDataFrame([(-1, text, len(text))], "doc_id long, text string, n_chars int"))
    clean = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert [tuple(r) for r in clean.where("doc_id = -1").collect()] == [(-1, "call [PHONE] now", 16)]


def test_piece_counts_are_those_of_the_longest_pieces():
    vocabulary = ["a", "b", "c", "a</w>", "b</w>", "c</w>", "ab", "abc", "bca</w>", "cab"]
    automaton = pieces.Automaton(vocabulary)

    def plain(word):
        signs, at, count = [*word[:-1], word[-1] + "</w>"], 0, 0
        while at < len(signs):
            at = next(e for e in range(len(signs), at, -1) if "".join(signs[at:e]) in vocabulary)
            count += 1
        return count

    words = ["".join("abc"[n // 3**i % 3] for i in range(size)) for size in range(1, 7) for n in range(3**size)]
    assert [automaton.pieces(w) for w in words] == [plain(w) for w in words]
    assert automaton.pieces("xa") == 1 and automaton.count(None) == 0


def test_every_speaker_gets_a_perspective(spark):
    # A made-up talk of three.
    turns = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yo <|end|>"), (1, 3, "ann", None), (None, None, None, "?")]
    got = chat.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    rows = {r.speaker: r for r in got}
    assert set(rows) == {"ann", "bob", "unknown"}
    assert [rows["ann"].text[a:b] for a, b in rows["ann"].learn] == ["Hi<|end|>", "<|end|>"]
    assert "<|user bob|>\nYo < |end|><|end|>" in rows["ann"].text and "<|user ann|>\nHi" in rows["bob"].text


def test_disguised_words_are_restored():
    # Deliberately disguised words, made up for the test.
    model = np.full((toxicity.ALPHABET, toxicity.ALPHABET), -6, np.float32)
    for a, b in zip("\0stupid", "stupid\0", strict=True):
        model[ord(a), ord(b)] = -0.5
    restorer = toxicity.Restorer(model)
    for text in ("stup1d", "$tup1d!", "s.t.u.p.i.d", "s t u p i d", "stuuuupid"):
        assert "stupid" in {w for token in toxicity.tokens(text) for w in restorer.words(token)}


def test_languages_of_mixed_texts():
    field = language.Field(["de", "en"])
    words = {"de": "der hund und die katze".split(), "en": "the dog and a cat".split()}
    field.fit([words["de"], words["en"]] * 5, [0, 1] * 5)
    names, scores = field.predict(["der hund", "a dog and the cat", None, "123"])
    assert names == ["de", "en", "und", "und"] and scores[2] == 0 and min(scores[:2]) > 0.5


def test_pseudo_likelihood_learns_order():
    tokens, network = likelihood.Tokens(["a", "b", "c"]), likelihood.Network.new()
    target, near, sizes = tokens.windows(["a b c " * 2000, None])
    seen = [np.full(p.shape, 1e-6, np.float32) for p in network.parts]
    before = network.log_chances(target, near).mean()
    for _ in range(30):
        network.learn(target, near, seen)
    assert sizes.tolist() == [6000, 0] and network.log_chances(target, near).mean() > before / 4
    assert likelihood.Network.unpack(network.pack()).log_chances(target, near) == pytest.approx(network.log_chances(target, near))


def test_every_word_is_trained_on(spark):
    # with four words in turn, each position modulo four has its own word
    text = "a b c d " * 20_000
    docs = spark.createDataFrame([(text,)], "text string")
    lexicon = likelihood.Lexicon(likelihood.count_words(docs))
    network = likelihood.train(likelihood.encode(docs, lexicon), lexicon.counts)
    target, near, _ = likelihood.Tokens(lexicon.frequent).windows([text])
    chances = network.log_chances(target, near)
    assert min(chances[target == t].mean() for t in range(1, 5)) > -1


def test_words_of_a_group_have_their_own_chance(spark, monkeypatch):
    # Made-up words with the same ending, less frequent than those with a token of their own; two are common.
    monkeypatch.setattr(likelihood, "COMMON", likelihood.FREQUENT + 2)
    frequent = " ".join(f"w{i}" for i in range(likelihood.FREQUENT)) + " "
    words = {"king": 8, "ring": 4, "sing": 3, "wing": 1}
    docs = spark.createDataFrame([(w, w) for w, n in words.items() for _ in range(n)] + [("none", None), ("all", frequent * 20)], "id string, text string")
    lexicon = likelihood.Lexicon(likelihood.count_words(docs))
    tokens, network = likelihood.Tokens(lexicon.frequent), likelihood.Network.new()
    rows = likelihood.score(likelihood.encode(docs, lexicon), network, lexicon).collect()
    got = {r.id: r.log_likelihood for r in rows if r.id != "all"}
    same = network.log_chances(*tokens.windows(["king"])[:2])[0]
    assert len(rows) == 18 and got == pytest.approx({w: same + math.log(n / 16) for w, n in words.items()} | {"none": 0})


def test_rare_words_are_joined_without_sorting_them(odd_docs, monkeypatch):
    monkeypatch.setattr(likelihood, "COMMON", 2)
    lexicon = likelihood.Lexicon(likelihood.count_words(odd_docs))
    scored = likelihood.score(likelihood.encode(odd_docs, lexicon), likelihood.Network.new(), lexicon)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [word" in plan


def test_likelihood_of_odd_rows_and_of_no_rows(spark, odd_docs):
    def scored(docs):
        lexicon = likelihood.Lexicon(likelihood.count_words(docs))
        encoded = likelihood.encode(docs, lexicon)
        return likelihood.score(encoded, likelihood.train(encoded, lexicon.counts), lexicon)

    found = scored(odd_docs)
    assert found.columns == ["doc_id", "n_words", "log_likelihood", "per_word"]
    rows = found.collect()
    words = {(i, len((t or "").split())) for i, t in ODD}
    assert len(rows) == len(ODD) and {(r.doc_id, r.n_words) for r in rows} == words
    assert all((r.per_word is None) == (r.n_words == 0) and r.log_likelihood <= 0 for r in rows)
    assert len({r.log_likelihood for r in rows if r.doc_id in (4, 5)}) == 1
    assert scored(odd_docs.limit(0)).collect() == []


def test_languages_are_fitted_however_rare(spark):
    # Made-up texts: one language has a million and a half, the other three.
    word = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    many = spark.range(1_500_000).select(F.lit("en").alias("lang"), F.concat(F.lit("the "), word).alias("text"))
    few = spark.range(3).select(F.lit("de").alias("lang"), F.concat(F.lit("der "), word).alias("text"))
    field = language.fit(many.union(few), documents=12)
    assert field.labels == ["de", "en"] and field.predict(["der", "the"])[0] == ["de", "en"]


def test_signs_at_the_end_and_doubled_letters_are_restored():
    # Deliberately disguised words, made up for the test.
    model = np.full((toxicity.ALPHABET, toxicity.ALPHABET), -6, np.float32)
    for word in ("\0stupid\0", "\0ass\0", "\0hate\0"):
        for a, b in zip(word, word[1:], strict=False):
            model[ord(a), ord(b)] = model[ord(a), 0 if b == "\0" else ord(b)] = -0.5
    restorer = toxicity.Restorer(model)
    for disguised, plain in {"a55": "ass", "a$$": "ass", "hat3": "hate", "stuupid": "stupid", "hat3!": "hate"}.items():
        assert plain in restorer.words(disguised)
    assert "covid" in restorer.words("covid19") and "letter" in restorer.words("letter")


def test_sections_of_a_dialogue_make_the_whole(spark):
    # A made-up talk; bob is silent in the second section and ann in the third.
    said = [("system", "Be kind"), ("ann", "Hi"), ("bob", "Yo"), ("ann", "So?"), ("ann", "Well"), ("cy", "é"), ("bob", "Bye"), ("cy", None)]
    turns = spark.createDataFrame([(1, i, *t) for i, t in enumerate(said)], "conv_id long, turn long, role string, text string")
    whole = {r.speaker: r for r in chat.perspectives(turns).collect()}
    parts = chat.perspectives(turns, section_turns=3).orderBy("speaker", "section").collect()
    assert len(parts) == 9 and set(whole) == {"ann", "bob", "cy"}
    for name, one in whole.items():
        own = [r for r in parts if r.speaker == name]
        assert "".join(r.text for r in own) == one.text and [x for r in own for x in r.learn] == one.learn
        assert [r.system for r in own] == ["", *["<|system|>\nBe kind<|end|>\n"] * 2]


def test_languages_with_long_texts_only_are_learned(spark):
    long = "und der die das nicht mit eine wird auch sich " * 100
    rows = [("de", long + str(i)) for i in range(3)] + [("en", f"the and of with that this from which {i}") for i in range(30)]
    field = language.fit(spark.createDataFrame(rows, "lang string, text string"))
    assert field.predict(["und das wird auch nicht", "this and that"])[0] == ["de", "en"]


def test_words_of_single_letters_are_parted_by_wider_gaps():
    assert {"you", "lose"} < toxicity.tokens("well y o u  l o s e now") and "a" in toxicity.tokens("a b")
