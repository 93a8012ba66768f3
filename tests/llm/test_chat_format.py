"""All chats in these tests are made up."""

import hashlib
import random

import pytest
from wayline.llm.chat_format import Template, chat_digests, format_chats

SCHEMA = "conversation long, message int, sequence long, kind string, role string, text string, part string"


def log(spark, events):
    rows = [(*e, "clash") for e in events]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def chats(formatted):
    """Turns and learned texts of each conversation, read back from the joined parts."""
    template, found = Template(), {}
    for r in sorted(formatted.collect(), key=lambda r: (r["conversation"] is None, r["conversation"], r["part"])):
        text, learned = found.get(r["conversation"], ("", []))
        found[r["conversation"]] = text + r["formatted"], learned + [template.unescape(r["formatted"][r["loss_start"] : r["loss_end"]])]
    return {c: (list(template.read(text)), "".join(learned)) for c, (text, learned) in found.items()}


def test_events_fold_into_final_messages(spark):
    events = [
        (1, 0, 1, "open", "user", "Helo"),
        (1, 0, 9, "edit", None, "Hello"),
        (1, 1, 2, "open", "assistant", "Go "),
        (1, 1, 3, "delta", None, "away"),
        (1, 1, 4, "regenerate", None, None),
        (1, 1, 5, "delta", None, "Good "),
        (1, 1, 6, "delta", None, "day"),
        (1, 2, 7, "seen", "user", "no event that changes a text"),
        (1, 3, 8, "delta", None, "no role"),
        (2, None, None, "open", None, None),
        (None, 0, 0, None, None, None),
        (None, 1, 0, "open", "assistant", "x"),
    ]
    found = chats(format_chats(log(spark, events)))
    assert found == {
        1: ([("user", "Hello"), ("assistant", "Good day"), ("", "no role")], "Good day"),
        2: ([("", "")], ""),
        None: ([("assistant", "x")], "x"),
    }
    assert format_chats(log(spark, events).limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(3))
def test_control_strings_survive(seed):
    rng, template = random.Random(seed), Template()
    words = [template.start, template.end, *template.others, "<", "\\", "[", "|im_end|>", "/s>", "\n", "%0A", "é", "s>", "INST]"]
    for _ in range(3000):
        role, text = ("".join(rng.choices(words, k=rng.randrange(6))) for _ in range(2))
        formatted, start, end = template.turn(role, text)
        assert list(template.read(formatted * 2)) == [(role, text)] * 2
        assert template.unescape(formatted[start:end]) == text
        assert not any(w.strip() in formatted[start:end] for w in (template.start, template.end, *template.others))
    assert template.escape("a < b [1] \\ c") == "a < b [1] \\ c"


def test_digests_of_a_long_conversation(spark):
    rng = random.Random(4)
    turns = {c: [(rng.choice(["user", "assistant"]), "é</s>" * rng.randrange(40)) for _ in range(n)] for c, n in ((1, 3), (2, 5000), (3, 1))}
    turns[3] = [("assistant", "long " * 1_000_000)]
    events = []
    for c, said in turns.items():
        for m, (role, text) in enumerate(said):
            events += [(c, m, 0, "open", role, text[:7]), (c, m, 1, "delta", None, text[7:])]
    found = {r["conversation"]: r for r in chat_digests(format_chats(log(spark, events))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c, said in turns.items():
        learned = "".join(t for r, t in said if r == "assistant")
        formatted = "".join(Template().turn(r, t)[0] for r, t in said)
        assert tuple(found[c])[1:] == (
            len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)), len(learned), sha(learned), len(formatted)
        )


def test_a_template_that_cannot_be_escaped_is_refused():
    with pytest.raises(ValueError, match="control string"):
        Template(start="<<SYS>>").escape("x")
