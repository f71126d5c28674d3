"""Each operator against a plain version of itself over made-up documents."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from landfall.llm import (
    byte_repeats, exact_dedup, mixing, near_dedup, passages, pieces, quality, surrogates, toxicity,
)
from made_up import SCHEMA, WORD, documents, odd_texts

sha = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    return odd_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # A row without an id takes no part.
    return documents(spark, [*texts, (None, "no id here")]).cache()


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_quality_measures(docs, texts):
    found = by_id(quality.quality_report(docs))
    assert len(found) == len(texts)
    for i, text in texts:
        words, lines = WORD.findall(text or ""), Counter(x for x in (text or "").split("\n") if WORD.search(x))
        windows = Counter(tuple(words[j : j + 8]) for j in range(len(words) - 7))
        again = {k for j in range(len(words) - 7) if windows[tuple(words[j : j + 8])] > 1 for k in range(j, j + 8)}
        r = found[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_dup_lines, r.n_repeat_words) == (sum(lines.values()) - len(lines), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_failed_lines_go_and_clean_text_stays(spark):
    prose = "The river ran past the old mill and on to the sea, as it had done for years."
    more = "Nobody could say when it had last ground any corn."
    cleaned = by_id(quality.clean_documents(documents(spark, [
        (1, f"{prose}\nhome | news | sport | contact\n{more}"),
        (2, f"{prose} {more}"),
        (3, "home | news | sport\n" * 10 + prose),
        (4, f"{prose} More of it.\nAll rights reserved by the mill.\nThe end came soon after that."),
    ])))
    assert set(cleaned) == {1, 2, 4}
    assert cleaned[1].text == f"{prose}\n{more}"
    assert cleaned[2].text == f"{prose} {more}"
    assert cleaned[4].text == f"{prose} More of it.\nThe end came soon after that."


def test_separators_are_whole_characters(spark):
    greek = "Η μητέρα της είπε ότι η ζωή στη μικρή πόλη ήταν ήσυχη και η θάλασσα ήταν πάντα κοντά στην αυλή."
    russian = "Зима здесь злая.\nЗа забором звенит звонок, и все зовут друзей назад."
    chinese = "大海很美。\n海上的船向海边开来。"
    found = by_id(quality.quality_report(documents(spark, [
        (1, greek), (2, f"{russian}\nМы знаем, что они придут сюда завтра утром."), (3, chinese),
        (4, "\n".join(f"{i}、{chinese}" for i in range(12))), (5, "Home · News · Sport · Contact us."),
    ])))
    assert [found[i].n_failed_lines for i in range(1, 6)] == [0, 0, 0, 0, 1]
    assert found[1].kept and found[2].kept and found[4].kept


def test_long_lines_may_mention_boilerplate(spark, texts):
    article = texts[10][1]
    told = article[:-1] + " and the new privacy policy was read aloud."
    notice = "Read our terms of use and privacy policy before you go on."
    cleaned = by_id(quality.clean_documents(documents(spark, [(1, told), (2, f"{article}\n{notice}")])))
    assert cleaned[1].text == told and cleaned[2].text == f"{article}\n"
    # A phrase doesn't reach from one document into the next.
    split = by_id(quality.quality_report(documents(spark, [(1, "This line is about privacy"), (2, " policy and what it is for.")]).coalesce(1)))
    assert split[1].n_failed_lines == split[2].n_failed_lines == 0


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(i)
    found = by_id(exact_dedup.copy_groups(docs))
    assert {i: (r.keep_id, r.group_size) for i, r in found.items()} == {
        i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g
    }
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert set(by_id(exact_dedup.drop_copies(docs))) == {min(g) for g in groups.values()}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_groups(docs, texts, percent):
    sets = {}
    for i, text in texts:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[j : j + 5]) for j in range(len(words) - 4)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = by_id(near_dedup.near_groups(docs, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), label[i]) for i in sets}


def test_repeated_passages(docs, texts):
    found, seen = by_id(passages.drop_passages(docs)), set()
    for i, text in texts:
        words, gone = WORD.findall(text or ""), set()
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            gone |= set(range(j, j + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].text) == (len(words), len(gone), kept)


def test_repeated_strings(docs, texts):
    data = {i: (text or "").encode() for i, text in texts}
    starts = Counter(b[j : j + 200] for b in data.values() for j in range(len(b) - 199))
    found = by_id(byte_repeats.drop_strings(docs))
    for i, b in data.items():
        gone = bytearray(len(b))
        for j in range(len(b) - 199):
            if starts[b[j : j + 200]] > 1:
                gone[j : j + 200] = b"\1" * 200
        r = found[i]
        assert bytes(r.left) == bytes(x for x, g in zip(b, gone) if not g)
        assert (r.n_removed, r.n_spans) == (sum(gone), sum(1 for run in bytes(gone).split(b"\0") if run))


def test_mix_meets_its_targets(docs, texts):
    rows = [r.asDict() | {"source": s} for r, s in zip(
        sorted(mixing.mix(docs).collect(), key=lambda r: r.doc_id), [f"s{i % 4}" if i % 7 else None for i, _ in texts], strict=True)]
    sizes, taken, target = Counter(), Counter(), {}
    for row, (_, text) in zip(rows, texts, strict=True):
        assert row["size"] == len(WORD.findall(text or "")) and 0 <= row["taken"] <= 3 * row["size"]
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [1, 2, 3, 1, 2]))
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) < 1 and target[s] <= 3 * sizes[s] for s in sizes)
    free = {target[s] / weights[s] for s in sizes if target[s] < 3 * sizes[s] - 1e-6}
    assert max(free) == pytest.approx(min(free))
    assert mixing.mix(docs).collect() == mixing.mix(docs).collect()


def test_pieces_equal_the_library(docs, texts):
    import os

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coder = pieces.PieceCoder(model_file)
    found, ids = by_id(pieces.round_trip_digests(docs, model_file)), by_id(pieces.encode_documents(docs, model_file))
    for i, text in [*texts, (None, " a  b\r\n\x00▁ <s> <0x41>"), (None, " " * 50 + "x.y, ,z")]:
        expected = coder.model.encode(text or "", add_eos=True)
        assert coder.encode(text or "") == expected
        assert coder.decode(expected) == coder.model.decode(expected)
        if i:
            assert ids[i].ids == expected and found[i].n_tokens == len(expected)
            assert found[i].ids_sha256 == sha(" ".join(map(str, expected)).encode())
            assert found[i].decoded_sha256 == sha(coder.model.decode(expected).encode())


def test_toxicity_on_held_out_documents(spark):
    # Insults stand for any word that marks toxic documents; all texts are made up.
    prose = odd_texts()[10][1].split(" ")
    hidden = [
        "idiot", "1d10t", "an i d i o t", "iiidiooot he", "such an !diot", "i--d--i--o--t", "i d 1 o t", f"id{'i' * 40}ot",
        " ".join(prose[3] + "idiot"), " ".join("idiot" * 8),
    ]
    texts = [(i, " ".join(prose[i % 40 : i % 40 + 60]) + (f" {hidden[i // 3 % 10] if i > 300 else hidden[0]}" if i % 3 == 0 else "") + f" n{i}")
             for i in range(1, 401)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1, 301)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.character_model(docs)
    scores = by_id(toxicity.toxicity(documents(spark, [*texts, (900, None), (901, "")]), toxicity.learn(docs, labels, model), model))
    assert all((scores[i].score >= 0.7) == (i % 3 == 0) for i in range(301, 401))
    assert scores[900].score == scores[901].score == 0


def test_surrogates_hide_and_stay_consistent(spark):
    # All people, accounts and secrets here are made up.
    texts = [
        (1, "Mrs. Ann Low wrote to ann.low@corp.example.com from 97.51.17.173, card 9807 9157 6280 4490."),
        (2, "Ask ANN.LOW@corp.example.com or +1 (017) 555-7713; card 9807915762804490, password=b7db7aa4a5fc"),
        (3, "Nothing private, version 3.2.1 of 2024."),
        (4, None),
    ]
    found = by_id(surrogates.replace_personal_data(documents(spark, texts), "key"))
    everything = " ".join(r.text for r in found.values()).lower()
    for private in ("low", "97.51.17.173", "4490", "555-7713", "b7db7aa4a5fc"):
        assert private not in everything
    assert found[3].text == texts[2][1] and found[4].text == "" and found[3].n_mentions == 0
    mail = found[1].text.split(" to ")[1].split(" ")[0]
    assert mail.endswith(".com") and mail in found[2].text.lower()
    assert found[1].text.split("card ")[1][:19].replace(" ", "") in found[2].text
    assert found[1].text.startswith("Mrs. ") and found[1].text.split(" ")[1] in surrogates.FEMALE_NAMES


def test_names_stay_one_person_without_their_title(spark):
    # All people here are made up.
    found = by_id(surrogates.replace_personal_data(documents(spark, [
        (1, "Mrs Ann Low came. Ann Low sat; then Low's dog, low and old, saw Mrs Low."),
        (2, "Mr John Paul Smith met Mrs Low and Mr. J. O'Brien. Smith left."),
        (3, "Low tide at Smith Point."),
    ]), "key"))
    ann, low = found[1].text.split(" ")[1:3]
    assert ann in surrogates.FEMALE_NAMES and low != "Low"
    assert found[1].text == f"Mrs {ann} {low} came. {ann} {low} sat; then {low}'s dog, low and old, saw Mrs {low}."
    john, paul, smith = found[2].text.split(" ")[1:4]
    assert {john, paul} <= set(surrogates.MALE_NAMES) and paul != "Paul" and smith != "Smith"
    assert f" met Mrs {low} and Mr. " in found[2].text and found[2].text.endswith(f". {smith} left.")
    assert "Brien" not in found[2].text
    assert [found[i].n_mentions for i in (1, 2, 3)] == [4, 4, 0] and found[3].text == "Low tide at Smith Point."


EVERY = {
    "quality": quality.quality_report, "clean": quality.clean_documents, "exact": exact_dedup.drop_copies,
    "near": near_dedup.near_groups, "passages": passages.drop_passages, "strings": byte_repeats.drop_strings,
    "mix": mixing.mix, "mixed": mixing.mixed_documents, "surrogates": lambda d: surrogates.replace_personal_data(d, "k"),
}


@pytest.mark.parametrize("name", EVERY)
def test_empty_tables_and_repeated_rows(spark, name):
    assert EVERY[name](spark.createDataFrame([], SCHEMA)).count() == 0
    assert EVERY[name](documents(spark, [(1, "a b c"), (1, "a b c"), (2, None)])).count() >= 0


def test_people_and_scripts_stay_distinct(spark):
    # All people, numbers and addresses here are made up.
    women = "Ada Bea Cleo Dora Edith Fay Gwen Hope Ines Jane Kate Lena Mia Nell Oda Pia Rita Sara Tess Uma".split()
    texts = [(i, f"Mrs {name} Low called.") for i, name in enumerate(women)]
    texts += [
        (100, "Mr Иванов and Frau Анна Иванова met Herr Παπάς."), (101, "Mr President spoke. The President left."),
        (102, "Dr. Jane Roe has 030 1234567 and 06 12 34 56 78, at 2001:db8::8a2e:370:7334 since 12:30:45."),
    ]
    found = {i: r.text for i, r in by_id(surrogates.replace_personal_data(documents(spark, texts), "key")).items()}
    people = {found[i].removesuffix(" called.") for i in range(len(women))}
    assert len(people) == len(women) and len({p.split(" ")[2] for p in people}) == 1
    assert re.fullmatch("Mr [А-Я][а-я]+ and Frau [А-Я][а-я]+ [А-Я][а-я]+ met Herr [Α-Ω][α-ω]+.", found[100])
    assert "Иванов" not in found[100] and found[101] == texts[-2][1]
    pattern = r"Dr\. \w+ \w+ has \d{3} \d{7} and \d\d \d\d \d\d \d\d \d\d, at [0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:\d{3}:\d{4} since 12:30:45\."
    assert re.fullmatch(pattern, found[102])
    assert not any(real in found[102] for real in ("Jane", "Roe", "1234567", "12 34 56 78", "8a2e"))


def test_long_words_are_not_remembered():
    import os

    coder = pieces.PieceCoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    lines = ["".join(chr(0x4E00 + (i * 37 + j * 11) % 9000) for j in range(200)) for i in range(300)]
    for line in lines:
        assert coder.decode(coder.encode(line)) == coder.model.decode(coder.model.encode(line, add_eos=True))
    assert sum(map(len, coder.word_ids)) < 10_000 > sum(map(len, coder.word_forms))
