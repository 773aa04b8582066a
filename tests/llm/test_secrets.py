"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import time

import pytest

from cartloom.llm import queries, secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_colliding_columns
from tests.support.comparing import assert_same_rows

HEX = "0123456789abcdef" * 2
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def reference_digest(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), i, f"{kind}:{match.start()}:{match.end()}")
        for i, (kind, pattern, group, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == i for span in spans) for i in range(3)]
    return (
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def find_literal_secrets(text: str) -> list[str]:
    return [
        text[span.start : span.end]
        for span in secrets.find_secrets(text)
        if span.kind == "literal"
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('dbPassword = "n0t-R3al!pw"', ["n0t-R3al!pw"]),
        ('{"client_secret": "q8#Zt1!mmp", "user": "q8#Zt1!mmp"}', ["q8#Zt1!mmp"]),
        ("database:\n  pwd: made!up#42\n  host: db7.local", ["made!up#42"]),
        ("export SIGNING_KEY=Zm9vYmFyMTIzNA==", ["Zm9vYmFyMTIzNA=="]),
        ("env['AUTH'] = 'k2j4h5g6f7d8s9'", ["k2j4h5g6f7d8s9"]),
        ('passphrase: str = "zebra9!lamp"', ["zebra9!lamp"]),
        ('settings: pwd := "zebra9!lamp"', ["zebra9!lamp"]),
        (
            'a = "x9!k"; b = a + "Lq2"; other = "n0t-R3al!pw"; db_pwd = b',
            ["x9!k", "Lq2"],
        ),
        ('PART=m4deUp!\nDB_PASS="${PART}-77xq"', ["m4deUp!", "-77xq"]),
        ('pwd = "ab1!"\npwd += "cd2?"', ["ab1!", "cd2?"]),
        ('a = "n0t-R3al!pw"\na = read()\npwd = a', []),
        (
            "<password>n0t-R3al!pw</password> run --api-key n0tR3al2",
            ["n0t-R3al!pw", "n0tR3al2"],
        ),
        (
            'dsn = "Server=db;Pwd=n0t-R3al!pw;" or postgres://app:n0tR3al2@db/x',
            ["n0t-R3al!pw", "n0tR3al2"],
        ),
        (
            'password_file = "/run/secrets/db1"; token_count = 123456789; key = "name"',
            [],
        ),
        (
            'pwd = "changeme123"; pwd = os.environ["DB_PWD1"]; pwd = "${FROM_VAULT}"; if pwd == "n0t-R3al!pw"',
            [],
        ),
        ('db.setPassword("n0t-R3al!pw"); db.setUser("n0t-R3al!pw")', ["n0t-R3al!pw"]),
        ('a = "x9!k"; client.withApiKey(a + "Lq2")', ["x9!k", "Lq2"]),
        (
            "define('DB_PASSWORD', 'made!up#42'); os.getenv('AUTH', 'k2j4h5g6f7')",
            ["made!up#42", "k2j4h5g6f7"],
        ),
        (
            'set_password("account-7", read()); set_token_count(123456789); check("password", "username")',
            [],
        ),
        (
            '#define WIFI_PASS "zebra9!lamp"\nENV DB_PWD m4deUp-77xq',
            ["zebra9!lamp", "m4deUp-77xq"],
        ),
        (
            "- name: DB_PWD\n  value: made!up#42\n- name: DB_HOST\n  value: db7.local",
            ["made!up#42"],
        ),
        (
            '<add key="Pwd" value="made!up#42"/> {"name": "pwd", "value": "zebra9!lamp"}',
            ["made!up#42", "zebra9!lamp"],
        ),
        ("<name>db.pwd</name>\n<value>made!up#42</value>", ["made!up#42"]),
        ('curl -H "Authorization: Bearer m4de.Up-77xq"', ["m4de.Up-77xq"]),
        (
            "tls:\n  private_key: |\n    bWFkZSB1cA1\n    Zm9yIHRlc3Q\n  other:\n",
            ["bWFkZSB1cA1", "Zm9yIHRlc3Q"],
        ),
        (
            'SIGNING_KEY = """\nbWFkZSB1cA1\nZm9yIHRlc3Q\n"""',
            ["bWFkZSB1cA1", "Zm9yIHRlc3Q"],
        ),
        (
            "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA1\n-----END EC PRIVATE KEY-----",
            ["bWFkZSB1cA1"],
        ),
        (
            f"-----BEGIN PUBLIC KEY-----\n{HEX}\n-----END PUBLIC KEY-----\npublic_key = '{HEX}'",
            [],
        ),
        ("secret: |\n  Ask the team for it.\n", []),
        ("The secret: patience and butter. It's a compass: northwards.", []),
    ],
)
def test_detects_literals_that_flow_into_sensitive_names(text, expected):
    assert find_literal_secrets(text) == expected


@pytest.mark.parametrize(
    "unit",
    ["a=", "a:", 'a="', '\\"', "a = a + a\n", "a=b(", "<a>", "://a:", "a=${", "aaaa"]
    + [
        "setA(",
        "setA(b+",
        "ENV a ",
        "name: a ",
        "a='''",
        " a: |\n",
        "-----BEGIN A-----",
        "\n",
        " ",
    ],
)
def test_adversarial_input_takes_linear_time(unit):
    start_time = time.process_time()
    secrets.find_secrets('a = "x1"\n' + unit * 20_000 + "\npwd = a")
    assert time.process_time() - start_time < 10


def test_base_spans_match_reference_patterns(spark, tmp_path, sample_texts):
    rng = random.Random(0)
    fragments = [
        "Token",
        "ſecret",
        "api_key",
        "=",
        ": ",
        '"',
        "abcd",
        "0f9e8d7c",
        HEX[:24],
        "AKIA",
        "A1B2C3D4",
        "😀",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts.values(),
        *("".join(rng.choices(fragments, k=20)) for _ in range(500)),
    ]
    with_colliding_columns(documents(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.secret_spans(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:-1] for row in actual],
        [(i, *reference_digest(text)) for i, text in enumerate(texts)],
    )
    for row in actual:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("literal")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_redaction_masks_only_secrets(spark):
    raw_text = f'😀 token = "{HEX}" and AKIA{"A1" * 8}, x = "n0t-R3al!pw"; pwd = x'
    docs = with_colliding_columns(
        documents(spark, [raw_text, raw_text, *EDGE_CASE_TEXTS])
    )
    expected = '😀 token = "[REDACTED]" and [REDACTED], x = "[REDACTED]"; pwd = x'
    redacted = secrets.redact(docs)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.collect()] == [
        expected,
        expected,
        *EDGE_CASE_TEXTS,
    ]
    assert secrets.find_secrets(expected) == []


def test_prefilter_does_not_skip_supported_syntax(spark):
    texts = [
        'setPwd("made!up#42")',
        '#define PWD "made!up#42"',
        "ENV PWD made!up#42",
        "SetEnv PWD made!up#42",
    ]
    expected = [text.replace("made!up#42", "[REDACTED]") for text in texts]
    assert [
        row.text for row in secrets.redact(documents(spark, texts)).collect()
    ] == expected


def test_scan_and_redact_match_lexer_for_each_syntax_in_isolation(spark):
    # The credential is fake test data.
    secret = "n0tR3al2"
    templates = [
        *(
            "DATABASE_URL=postgres://app:%s@db/x",
            "see redis://:%s@cache",
            "ftp://zoë:%s@files",
        ),
        *(
            "pwd = '%s'",
            "pwd: %s",
            "pwd := %s",
            "pwd => %s",
            "pwd += %s",
            "a = '%s'; pwd = a",
        ),
        *(
            "setPwd('%s')",
            "define('PWD', '%s')",
            "#define PWD %s",
            "ENV PWD %s",
            "setenv PWD %s",
        ),
        *(
            "Server=db;Pwd=%s;",
            "<pwd>%s</pwd>",
            "run --pwd %s",
            "Authorization: Basic %s",
        ),
        *("name: pwd\nvalue: %s", "<name>pwd <value>%s"),
        *("pwd = '''\n%s\n'''", "pwd: |\n  %s\n", "-----BEGIN PRIVATE KEY-----\n%s\n"),
        *("pw_d = %s", "Se.Cret = %s", "toſken = %s", "-----BEGIN SE CRET-----\n%s\n"),
    ]
    texts = [template % secret for template in templates]
    assert all(find_literal_secrets(text) == [secret] for text in texts)
    docs = documents(spark, texts)
    scanned = [
        list(map(tuple, row.secrets)) for row in secrets.scan_secrets(docs).collect()
    ]
    assert scanned == [secrets.find_secrets(text) for text in texts]
    assert [row.text for row in secrets.redact(docs).collect()] == [
        template % "[REDACTED]" for template in templates
    ]


def test_empty_input_returns_no_rows(spark):
    assert secrets.scan_secrets(documents(spark, [])).collect() == []
