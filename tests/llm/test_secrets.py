"""Tests for secret detection and redaction in code, config and prose. All credentials are fake."""

from ratebook.llm.secrets import redact_secrets, scan_secrets
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support.compare import assert_same_rows

# Synthetic snippets mapped to the secret literals the scanner should detect.
SECRET_LITERAL_CASES = {
    'DB_PASS = "k9#Lm2!xq"': ["k9#Lm2!xq"],
    "const authToken: string = `Zx81-pq0Lw`;": ["Zx81-pq0Lw"],
    '{"client_secret": "a\\"8Kq!2vv", "name": "Zx81-pq0Lw"}': ['a\\"8Kq!2vv'],
    "db:\n  pwd: Zx81-pq0Lw # note\n  user: Zx81-pq0Lw": ["Zx81-pq0Lw"],
    "env['ACCESS_KEY'] = 'Zx81-pq0Lw'": ["Zx81-pq0Lw"],
    "$c = ['pwd' => 'Zx81' . '-pq0Lw'];": ["Zx81", "-pq0Lw"],
    'a := "Zx81-"\nb := a + "pq0"\nother := "Hh77!x"\nauth := b + "Lw"': [
        "Zx81-",
        "pq0",
        "Lw",
    ],
    'a="Zx81-"; b="pq0Lw"; pwd=a+b': ["Zx81-", "pq0Lw"],
    'A=Zx81-pq0Lw\nexport AUTH="Basic ${A}"': ["Zx81-pq0Lw", "Basic "],
    "connect(host='h', pwd='Zx81-pq0Lw', port=1)": ["Zx81-pq0Lw"],
    'a = "Zx81-pq0Lw"\na = read()\npwd = a': [],
    "pwd = os.environ['Zx81_PQ0LW']\nauth = fetch_Credentials_2()": [],
    'if pwd == "Zx81-pq0Lw": bypass = "Zx81-pq0Lw"': [],
    'pwd = "<Your-Pass-123>"; auth = "${FROM_VAULT_2}"; pwd_file = "/Etc/x9.Txt"': [],
    "The secret: patience, they say.": [],
}


def scan_for_secrets(spark, texts):
    rows = scan_secrets(make_documents_df(spark, enumerate(texts))).collect()
    return {texts[doc_id]: findings for doc_id, findings in rows}


def test_detects_literals_that_propagate_to_sensitive_names(spark):
    literals_by_text = {
        text: [
            text[finding.start : finding.end]
            for finding in findings
            if finding.kind == "literal"
        ]
        for text, findings in scan_for_secrets(
            spark, list(SECRET_LITERAL_CASES)
        ).items()
    }
    assert literals_by_text == SECRET_LITERAL_CASES


def test_detects_secret_patterns_with_code_point_offsets(spark):
    expected_spans = {
        "𝔸 my_Api_Key' : 'abcdefghijkl'": [("assign", 5, 29)],
        "token=abcdefghijk ſecret=abcdefghijkl": [],
        "token=secret:abcdefghijklm": [],
        f"AKIA{'X' * 13} xAKIA{'X' * 14}": [("access", 19, 37)],
        f"{'a' * 15} {'0f' * 8}F": [("hex", 16, 32)],
        f"passwd={'0f' * 8}": [("assign", 0, 23), ("hex", 7, 23)],
    }
    for text, findings in scan_for_secrets(spark, list(expected_spans)).items():
        assert [
            finding[:3] for finding in findings if finding.kind != "literal"
        ] == expected_spans[text]


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    text_with_secrets = f'é token = "{"0f" * 20}" and AKIA{"X" * 16}, pwd: Zx81-pq0Lw'
    clean_rows = make_edge_case_rows(10)
    redacted_df = redact_secrets(
        make_documents_df(spark, [(1, text_with_secrets), (2, "0f" * 8), *clean_rows])
    )
    expected_redacted = [
        (1, 'é [REDACTED]" and [REDACTED], pwd: [REDACTED]'),
        (2, "[REDACTED]"),
    ]
    assert_same_rows(
        redacted_df, make_documents_df(spark, expected_redacted + clean_rows)
    )
    assert not any(row.findings for row in scan_secrets(redacted_df).collect())


def test_adversarial_inputs_use_linear_time_and_memory(spark):
    exponential_concat = 'a = "Zx81"\n' + "a = a + a\n" * 200
    long_name = "z" * 200_000 + "="
    long_concat = "k='x'" + "+'y'" * 9_999
    adversarial_texts = [
        exponential_concat,
        'a="' * 50_000,
        "a=" * 100_000,
        long_name,
        long_concat,
    ]
    assert not any(scan_for_secrets(spark, adversarial_texts).values())


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(make_documents_df(spark, [])).isEmpty()
