"""Tests for regex- and lexer-based secret detection and redaction. All credentials are fake."""

import io
import math
import random
import re
import time
import tokenize
from collections import Counter
from hashlib import sha256

import pytest

from cofilter.llm.queries import secret_spans
from cofilter.llm.secret_scan import (
    PATTERNS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_texts,
    generate_prose,
    read_table_rows,
)
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_matches(text):
    matches = [
        (m, 0, "assign")
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m, 1, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [
        (m, 2, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    matches.sort(key=lambda entry: (entry[0].start(), entry[1]))
    return [f"{kind}:{match.start()}:{match.end()}" for match, _, kind in matches]


def find_lexer_secrets(text):
    return [
        (f.kind, text[f.start : f.end])
        for f in find_secrets(text)
        if f.kind not in PATTERNS
    ]


def test_patterns_match_reference_on_sample_edge_case_and_random_texts(
    spark, small_slices, medium_dir, tmp_path
):
    fragments = [
        "ToKen",
        "paſſword",
        "api_key",
        "AKIA",
        "X7" * 4,
        "0af" * 4,
        *"=: \"'é🙂\n",
    ]
    texts = [row["text"] for row in read_table_rows(medium_dir, "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(1, fragments, 3000, 40),
        f"{generate_prose(1, 60_000)} secret: at-the-end",
    ]
    documents(spark, texts, "findings").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    assert all(sum(row[f"n_{kind}"] for row in rows) > 10 for kind in PATTERNS)
    for row, text in zip(rows, texts, strict=True):
        expected_spans = reference_matches(text or "")
        counts = [
            sum(span.startswith(kind) for span in expected_spans) for kind in PATTERNS
        ]
        assert row[1:5] == (
            *counts,
            sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span.startswith((*PATTERNS,))
        ] == expected_spans


@pytest.mark.parametrize(
    "template",
    [
        'dbPassphrase = "{}"',
        "signing_key: str = '{}'",
        'val clientSecret: String = "{}";',
        'masterKey := "{}"',
        "$config['db_pwd'] = '{}';",
        "'credentials' => '{}',",
        '{{"user": "me", "privateKey": "{}"}}',
        "connect(host='h', pwd='{}')",
        "export AWS_ACCESS_KEY={}\nHOME=/root",
        "database:\n  pass: {}  # rotated",
        'url = "Server=db;Pwd={};Timeout=3"',
        "run --db-password={} --quiet",
        'SECRET_KEY = """{}"""',
        'pwd = (\n    "{}"\n)',
        'String pwd =\n    "{}";',
        'pwd = \\\n    "{}"',
        "pass:\n  {}\nuser: me",
        "private_key: |\n  {}\nuser: me",
        "data: |\n  db:\n    pwd: >-\n      {}\n\n    user: me",
        '<db><ns:password kind="plain">\n  {}\n</ns:password></db>',
        '<add key="DbPwd" value="{}" />',
        "- name: DB_PWD\n  value: {}",
        '#define API_SECRET "{}"',
        "define('DB_PWD', '{}');",
        'pwd = os.getenv("X", "{}")',
        'x = os.environ.get("DB_PWD", "{}")',
        'const pwd = process.env.X || "{}";',
        "URL=https://h/?pwd={}&user=me",
    ],
)
@pytest.mark.parametrize(
    "secret", ["Zq8!vR2&mK9xTail", "A" * 5000 + "7+Q9/x=="], ids=len
)
def test_detects_literals_assigned_to_sensitive_names(template, secret):
    assert find_lexer_secrets(template.format(secret)) == [("literal", secret)]


@pytest.mark.parametrize(
    ("template", "secret"),
    [
        ("DB_PWD={}\nHOME=/root", "Zq8!(vR2);m,K9'x]"),
        ("export DB_PWD={};", "Zq8(vR2)mK9"),
        (
            "signing_key: |\n  {}\n\nnext: 1",
            "-----BEGIN KEY-----\n  Zq8\n\n  -----END KEY-----",
        ),
    ],
)
def test_values_are_not_truncated_at_punctuation_or_newlines(template, secret):
    assert find_lexer_secrets(template.format(secret)) == [("literal", secret)]


def program(seed):
    """Generate random Python assignments that concatenate literals and earlier variables."""
    rng = random.Random(seed)
    defined_names = []
    lines = []
    fragments = [
        "Zq8",
        "!vR2",
        "A" * 300,
        "AA",
        "<",
        ">",
        "your ",
        "é🙂",
        "abcdefghijklmnopq",
        "$",
    ]
    for name in rng.choices(["a", "b", "db_pwd", "client_secret", "token_file"], k=12):
        terms = [
            (
                rng.choice(defined_names)
                if defined_names and rng.random() < 0.4
                else "\0".join(map(repr, rng.choices(fragments, k=rng.randint(1, 2))))
            )
            for _ in range(rng.randint(1, 3))
        ]
        template, separator = rng.choice(
            [("{}", " "), ("(\n  {}\n)", "\n  "), ("\\\n {}", " \\\n ")]
        )
        lines.append(
            f"{name} = "
            + template.format(" + ".join(terms).replace("\0", separator))
            + "\n"
        )
        defined_names.append(name)
    return "".join(lines)


def reference_scores(source):
    """Parse the source with Python's tokenizer and score each fully concatenated value."""
    line_starts = [0, *(match.end() for match in re.finditer("\n", source))]
    spans, scores, statement = {}, {}, []
    for token in tokenize.generate_tokens(io.StringIO(source).readline):
        if token.type == tokenize.NAME:
            statement.append((token.string, spans.get(token.string, [])))
        elif token.type == tokenize.STRING:
            start = line_starts[token.start[0] - 1] + token.start[1]
            statement.append((None, [(start + 1, start + len(token.string) - 1)]))
        elif token.type == tokenize.NEWLINE:
            (name, _), *terms = statement
            spans[name], statement = [
                span for _, term_spans in terms for span in term_spans
            ], []
            value = "".join(source[start:end] for start, end in spans[name])
            entropy_bits = sum(
                n * math.log2(len(value) / n) for n in Counter(value).values()
            )
            score = {"db_pwd": 0.75, "client_secret": 1}.get(name, 0) * min(
                1, 0.6 + entropy_bits / 128
            )
            if score >= 0.5 and not re.fullmatch(
                r".{0,5}|(.)\1*|<.*>|your .*|\$[^\W\d]+", value
            ):
                scores = dict.fromkeys(spans[name], score) | scores
    return scores


def test_scores_match_reference_on_generated_programs():
    n_spans = 0
    for source in map(program, range(300)):
        actual = {
            (f.start, f.end): f.score
            for f in find_secrets(source)
            if f.kind not in PATTERNS
        }
        assert actual == pytest.approx(reference_scores(source)), source
        n_spans += len(actual)
    assert n_spans > 2000


def test_score_threshold_is_inclusive():
    text = 'pwd = "Zq8!vR2&mK9xTail-0"'
    assert [finding.score for finding in find_secrets(text, 0.75)] == [0.75]
    assert find_secrets(text, math.nextafter(0.75, 1)) == []


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "Zq8!vR2"\nb = a\npwd = b', [("propagated", "Zq8!vR2")]),
        ('a = "Zq8"\npwd = a + "!vR2"', [("propagated", "Zq8"), ("literal", "!vR2")]),
        ("SEED=Zq8!vR2\nPWD=${SEED}\nAUTH=$SEED", [("propagated", "Zq8!vR2")]),
        (
            't = "Zq8!vR2"\nauth = f"Key {t}"',
            [("propagated", "Zq8!vR2"), ("literal", "Key ")],
        ),
        ('a = "stale!1"\na = "Zq8!vR2"\npwd = a', [("propagated", "Zq8!vR2")]),
        (
            'pwd = "Zq8!vR2" "mK9xTail"',
            [("literal", "Zq8!vR2"), ("literal", "mK9xTail")],
        ),
        ('a = "Zq8!vR2"\na = read()\npwd = a', []),
        (r'pwd = "Zq8\"vR2"', [("literal", r"Zq8\"vR2")]),
    ],
)
def test_constants_are_propagated(text, expected):
    assert find_lexer_secrets(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "Zq8!vR2#mK"',
        'password_file = "/etc/app/1.conf"',
        'tokenizer = "bpe-50k.json"',
        'pwd = os.environ["DB_PWD_1"]',
        "pwd = settings.value",
        'pwd == "Zq8!vR2#mK"',
        'pwd = "<your password>"',
        'pwd = "********"',
        "PWD=${UNKNOWN_1}",
        "PWD=$(cat /run/1.txt)",
        "pwd = vault.read(path_1)",
        'pwd = prompt("Password", "Try again!")',
        'pwd:\n  "min_length": 12',
        "secret: |\nnext: Zq8!vR2#mK",
        "They told me a secret: nobody knows.",
    ],
)
def test_harmless_assignments_are_not_reported(text):
    assert find_lexer_secrets(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        *[
            "a=a+a\n",
            'pwd="',
            "pwd=`",
            "a-",
            "a=",
            "x=y + ",
            "a:",
            "k='''",
            "a=(",
            "a=x?",
            "a=x&",
        ],
        *[
            '"a=" ',
            "<pwd>",
            "<pwd ",
            "pwd: |\n ",
            "#define a ",
            'get("a",',
            "a= \n",
            " ",
        ],
    ],
)
def test_adversarial_inputs_take_linear_time(unit):
    start_time = time.process_time()
    find_secrets('a="Zq8!vR2"\n' + unit * 40_000 + "(\npwd=a")
    assert time.process_time() - start_time < 8


def test_deeply_nested_blocks_take_linear_time():
    text = "".join(f"{' ' * n}pwd: |\n" for n in range(2500))
    start_time = time.process_time()
    assert len(find_secrets(text)) == 2499 and time.process_time() - start_time < 8


def test_redaction_replaces_only_secrets(spark):
    raw_texts = [
        f'é🙂 token = "{"0af" * 9}" and AKIA{"X7" * 8}.',
        'a = "Zq8!vR2"; pwd = a',
    ] * 2
    expected_texts = [
        'é🙂 token = "[SECRET]" and [SECRET].',
        'a = "[SECRET]"; pwd = a',
    ] * 2
    clean_texts = [
        text for text in EDGE_CASE_TEXTS if not reference_matches(text or "")
    ]
    redacted = redact_secrets(documents(spark, raw_texts + clean_texts))
    assert_same_rows(redacted, enumerate(expected_texts + clean_texts))
    assert scan_secrets(redacted).filter("size(findings) != 0").collect() == []


def test_empty_table(spark):
    assert scan_secrets(redact_secrets(documents(spark, []))).collect() == []
