"""Staged CSV texts against the standard csv module, odd and very long ones too."""

from __future__ import annotations

import csv
import io
import random
import time

from plenaria.sources.staged_csv import csv_fields

FILES = "file_id long, file_name string, written_at timestamp_ntz, content string"


def parsed(spark, texts):
    files = spark.createDataFrame([(i, "1_x.csv", None, t) for i, t in enumerate(texts)], FILES)
    return {tuple(r) for r in csv_fields(files).collect()}


def plain(texts):
    found = set()
    for i, text in enumerate(texts):
        header, *lines = csv.reader(io.StringIO(text, newline=""), delimiter=";")
        for n, line in enumerate(lines, 1):
            found |= {(i, n, name, (line[j] or None) if j < len(line) else None) for j, name in enumerate(header)}
    return found


def test_odd_texts(spark):
    """Values with every separator, quote and control sign, made up for the test."""
    rng = random.Random(1)
    signs = ["a", "é", ";", '"', "\n", "\r\n", " ", "\x1b", "\x1e", "\x1f", "\x1be", "\x1br", "e", "r", "f", "\\", "$1", ""]
    texts = []
    for _ in range(300):
        out = io.StringIO(newline="")
        ends = rng.choice(["\n", "\r\n"])
        write = csv.writer(out, delimiter=";", lineterminator=ends).writerow
        write(["id", "a.b", 'quo"ted;name'])
        for _ in range(rng.randrange(4)):
            write([str(rng.randrange(9)), *("".join(rng.choices(signs, k=rng.randrange(7))) for _ in range(rng.randrange(1, 4)))])
        texts.append(out.getvalue() if rng.random() < 0.7 else out.getvalue().removesuffix(ends))
    assert parsed(spark, texts) == plain(texts)


def test_time_follows_the_length(spark):
    def text(lines):
        return "id;text\n" + "".join(f'{i};"line\nbreak; and ""quote"" {i}"\n' for i in range(lines))

    csv_text = text(250_000)
    assert len(csv_text) > 9_000_000
    started = time.monotonic()
    files = spark.createDataFrame([(1, "1_x.csv", None, csv_text)], FILES)
    found = csv_fields(files).where("field = 'text' and line_no = 250000").collect()
    assert found[0]["value"] == 'line\nbreak; and "quote" 249999'
    assert time.monotonic() - started < 60
