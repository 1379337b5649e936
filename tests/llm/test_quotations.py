"""Test reply threading and transcript building on synthetic conversations."""

from crawlsight.llm.quotations import build_transcripts, link_replies, split_quotations
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents

MESSAGES = "conv_id long, turn long, role string, text string"

# All turns, roles and texts are synthetic.
DISCUSSION = [
    (1, 0, "user", "My pump rattles at night. What can I do?\nIt is new"),
    (
        1,
        1,
        "assistant",
        "On Monday, Ann wrote:\n\n> my pump RATTLES\n> at night.\n\nBleed the air.",
    ),
    (1, 2, "assistant", "> It is new\nThen return it."),
    (
        1,
        3,
        "user",
        "> Ann wrote:\n> > My pump rattles at night. What can I do?\n>Bleed the air.\nDone.",
    ),
    (1, 7, "user", "> Nobody said this.\nThanks."),
    (1, 8, "user", "> > Then return it.\n> (lost)\nNo."),
    (2, 0, "user", "> Bleed the air.\n> Said later.\nHello."),
    (2, 1, "user", "Said later."),
]


def test_links_reply_to_quoted_message(cluster):
    linked_df = link_replies(documents(cluster, DISCUSSION, MESSAGES))
    assert_same_rows(
        linked_df.select(
            "message.conv_id", "message.turn", "parent.turn", "quote_level", "text"
        ),
        [
            (1, 0, None, None, DISCUSSION[0][3]),
            (1, 1, 0, 1, "Bleed the air."),
            (1, 2, 0, 1, "Then return it."),
            (1, 3, 1, 1, "Done."),
            (1, 7, 3, None, "Thanks."),
            (1, 8, 2, 2, "No."),
            (2, 0, None, None, "Hello."),
            (2, 1, 0, None, "Said later."),
        ],
    )


def test_transcripts_follow_reply_chains_and_split_long_threads(cluster):
    long_thread = [
        (3, turn, "user", f"> Step {turn - 1}\nStep {turn}") for turn in range(9)
    ]
    edge_cases = [(None, None, None, None)] * 2 + [
        (None, 0, "user", "x " * 200_000),
        (4, 0, "a", ""),
        (4, 0, "b", ""),
    ]
    transcripts = build_transcripts(
        documents(cluster, DISCUSSION + long_thread + edge_cases, MESSAGES), 4
    ).collect()
    assert_same_rows(
        [row[:-1] for row in transcripts],
        [
            (1, 0, 0, None, 2, [0, 1, 3, 7]),
            (1, 2, 0, 0, 2, [2, 8]),
            (2, 0, 0, None, 0, [0, 1]),
            (3, 0, 0, None, 3, [0, 1, 2, 3]),
            (3, 0, 1, 3, 4, [4, 5, 6, 7]),
            (3, 0, 2, 7, 1, [8]),
            (4, 0, 0, None, 0, [0, 0]),
            (None, None, 0, None, 0, [None, 0]),
        ],
    )
    texts = {row.text for row in transcripts}
    assert "<|assistant|>\nThen return it.\n<|end|>\n<|user|>\nNo.\n<|end|>" in texts
    assert f"<|unknown|>\n\n<|end|>\n<|user|>\n{'x ' * 200_000}\n<|end|>" in texts


def test_duplicate_rows_do_not_affect_transcripts(cluster):
    rows = [*DISCUSSION, (5, 0, "user", "> My own words.\nMy own words.")]
    expected_df = build_transcripts(documents(cluster, rows, MESSAGES))
    duplicated_df = documents(cluster, rows * 3 + rows[1:2] * 50, MESSAGES)
    assert_same_rows(build_transcripts(duplicated_df), expected_df)


def test_matches_rewrapped_quotation_in_script_without_spaces():
    _, original_keys = split_quotations("水泵很吵。我该怎么办？")
    _, quoted_keys = split_quotations("> 我该怎\n> 么办？")
    assert (
        len({key for key, _, _ in original_keys} & {key for key, _, _ in quoted_keys})
        == 1
    )


def test_fenced_code_is_not_treated_as_quotation():
    code = "She said:\n```\n>>> 1 + 1\n```"
    assert split_quotations(f"{code}\n> quoted")[0] == code


def test_empty_input(cluster):
    assert build_transcripts(cluster.createDataFrame([], MESSAGES)).collect() == []
