"""Task functions run where the package is not installed, and on very long texts."""

from __future__ import annotations

import subprocess
import sys
import time

import pytest
from pyspark import cloudpickle

from flowtally.llm import byte_bpe, decontamination, secrets, words

RUN = """
import pickle, sys
sys.modules["flowtally"] = None  # an import of the package fails
function, arguments = pickle.load(sys.stdin.buffer)
print(function(*arguments))
"""


def matches(texts, items):
    import numpy as np

    index = decontamination.ItemIndex.build(list(range(len(items))), items, 0.2, 0.99)
    data = "".join(texts).encode()
    bounds = np.cumsum([0, *(len(t.encode()) for t in texts)])
    return len(decontamination.Matcher(index).matches(np.frombuffer(data, np.uint8), bounds))


@pytest.mark.parametrize("function,arguments,expected", [
    # a bearer string made up for the test
    (secrets.secret_spans, ("bearer qX7vR2mZk9TpL4wN8sYd3HcF",), "[('novel', 7, 31)]"),
    (matches, (["one two three four five six seven eight nine ten"], ["two three four five six seven eight nine"]), "1"),
    (words.character_kinds, (), None),
])
def test_task_functions_need_no_package(function, arguments, expected):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    shipped = cloudpickle.dumps((function, arguments))
    run = subprocess.run([sys.executable, "-c", RUN], input=shipped, capture_output=True, cwd="/", env={"PATH": ""})
    assert run.returncode == 0, run.stderr.decode()[-2000:]
    assert expected is None or run.stdout.decode().strip() == expected


def test_secrets_take_time_in_proportion_to_the_text():
    line = "token: abcdef0123456789abcdef01 bearer none\n"  # made up for the test
    spent = []
    for n in (2_000, 16_000):
        start = time.process_time()
        assert len(secrets.secret_spans(line * n)) == 2 * n
        spent.append(time.process_time() - start)
    assert spent[1] < 24 * spent[0]


def test_parts_of_long_texts_are_encoded_as_the_whole(monkeypatch):
    pieces = ["it's a", "  b c", "\n\n d", "é f9 ", "x y z", "... ok", " '", "s a b"]
    text = "".join(pieces[i * i % 7 + i % 2] for i in range(3000))
    ranks = {bytes([b]): b for b in range(256)} | {b"a b"[i:]: 256 + i for i in range(2)} | {b" y": 300, b"ok": 301}
    encoder = byte_bpe.Encoder(ranks)
    whole = encoder([text])[0]
    monkeypatch.setattr(byte_bpe, "PART", 50)
    parts = byte_bpe.parts_of(text)
    assert len(parts) > 20 and "".join(parts) == text
    assert b"".join(encoder([part])[0] for part in parts) == whole
