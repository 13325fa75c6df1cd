"""Conversations against a plain search of every message's words in every other's quotes."""

import random
import re

from epistle.functions.mime import REPLY_MARKER
from epistle.operators.conversations import MIN_WORDS, conversations


def _expected(bodies):
    """Originals and conversation of each message by comparing all pairs."""
    words = lambda text: " " + " ".join(w.lower() for w in re.findall(r"[^\W_]+", text or "")) + " "
    own = {k: words((b or "").split(REPLY_MARKER, 1)[0]) for k, b in bodies.items()}
    quoted = {k: words((b or "").partition(REPLY_MARKER)[2]) for k, b in bodies.items()}
    originals = {k: sorted(o for o in bodies if o != k and len(own[o].split()) >= MIN_WORDS and own[o] in quoted[k]) for k in bodies}
    group = {k: k for k in bodies}
    for _ in bodies:
        for k, found in originals.items():
            low = min(group[m] for m in [k, *found])
            for m in [k, *found]:
                group[m] = low
    return {k: (originals[k], group[k]) for k in bodies}


def _found(spark, bodies):
    rows = conversations(spark.createDataFrame(list(bodies.items()), "msg_key string, body string")).collect()
    assert len(rows) == len(bodies)
    return {r.msg_key: (r.originals, r.conversation) for r in rows}


def test_threads_copies_forms_and_odd_messages(spark):
    # Made-up messages; "form" ones begin alike and end differently.
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["gas", "price", "Über", "плата", "meet", "at", "noon", "7", "x-y"]) for _ in range(n))
    quote = lambda body: f"\n{REPLY_MARKER}\n" + "".join(f"> {line}\n" for line in body.split("\n"))
    bodies, form = {"empty": "", "none": None, "only/quote": quote(text(30))}, text(25)
    for i in range(12):
        bodies[f"form/{i}"] = f"{form}\n{text(i % 5)} end"
    for i in range(12):
        bodies[f"answer/{i}"] = text(22 + i) + quote(bodies[f"form/{i}"])
    for i in range(6):  # a chain, with copies of its first message
        bodies[f"chain/{i}"] = text(40) + (quote(bodies[f"chain/{i - 1}"].split(REPLY_MARKER)[0].replace(" ", "\n")) if i else "")
    bodies |= {"copy/1": bodies["chain/0"], "copy/2": bodies["chain/0"].upper(), "short": text(5), "answers/short": "ok" + quote("one two")}
    bodies["quotes/itself"] = form + quote(form)
    bodies["two/quotes"] = text(3) + quote(bodies["form/3"]) + quote(bodies["chain/0"])
    bodies["exactly"] = " ".join(f"w{i}" for i in range(MIN_WORDS))
    bodies["answers/exactly"] = quote(bodies["exactly"])
    assert _found(spark, bodies) == _expected(bodies)


def test_no_messages(spark):
    assert conversations(spark.createDataFrame([], "msg_key string, body string")).collect() == []
