"""Small edge-case tables with frequent null, empty, duplicate and malformed values.

All names, text and errors are synthetic. The random generator is seeded, so the tables are deterministic.
"""

import datetime
import json
import random
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql.types import ArrayType, LongType, StructType

from tests.support.plain_xml import RECORD_SCHEMA, to_archive_row

START = datetime.datetime(2018, 1, 1, 23, 30, tzinfo=datetime.UTC)

HEADING_NAMES = [
    "Aspirin",
    " ASPIRIN ",
    "Heart Attack",
    "heart_attack",
    "Stroke",
    "Ménière",
    "AG-221",
    "",
]
TEXTS = [
    "Aspirin-induced asthma",
    "nonaspirin AG-2210 and (AG-221).",
    'a "quoted", back\\slashed|text',
    "two\nlines\tand a tab",
    " naïve – \U0001f9ec ",
    "heart attack after c++ and β-blocker",
    "heart",
    "007",
    "",
]
TRIAL_IDS = [
    "NCT1",
    "NCT1",
    "NCT1",
    "nct1",
    " NCT2",
    "NCT3",
    "NCT4",
    "NCT5",
    "NCT6",
    "",
]

# Candidate values for each leaf field, keyed by path suffix.
LEAF_VALUES = {
    "PMID._VALUE": [7] * 12 + list(range(1, 60)),
    "PMID._Version": [1, 1, 2],
    "NlmUniqueID": [1, 1, 2, 3],
    "Year": [2013, 2014, 2015, 2016, 2017, 2017, 2018, 1999, 987, 0],
    "ArticleDate.Month": [1, 2, 6, 12, 13, 0],
    "PubDate.Month": ["Feb", "Dec", "feb", "06", "6", "13", "006", ""],
    "Day": [1, 9, 28, 31, 123, 0],
    "Season": ["Spring", "Fall", "winter"],
    "MedlineDate": [
        "2016 Dec-2017 Jan",
        "2014 Spring-Summer",
        "2017 Dec 23- 30",
        "Fall 2013-2014",
        "0042",
        "undated",
    ],
    "LastName": [
        "Lee",
        "Lee",
        " lee ",
        "Müller",
        "Muller",
        "O'Neil",
        "Ito",
        "Roy",
        "Diaz",
        "a, b",
        "a",
        " ",
    ],
    "ForeName": ["Ann", "ANN", "A", "b, ", ""],
    "Initials": ["A", "AB", ""],
    "Identifier._VALUE": [
        "0000-0001",
        "00000001",
        "https://ids.example/0000-0001",
        "0000-000X",
        "0000000x",
        "a/",
        "-",
    ],
    "Affiliation": [
        "Univ of Arden, Arden",
        " univ of arden, arden",
        "Birch Hospital",
        "Cedar Lab",
        "Elm Inst",
        " ",
    ],
    "DescriptorName._UI": ["D1", "D1", "D2", "D3", "D4", "D5", "D18", "d1", "GHOST"],
    "DescriptorName._VALUE": HEADING_NAMES,
    "NameOfSubstance._UI": ["D1", "C1", "C2"],
    "NameOfSubstance._VALUE": HEADING_NAMES,
    "Keyword._VALUE": ["aspirin", "Stroke ", "a|b", "Inhaler", "gene", " ", ""],
    "_MajorTopicYN": ["Y", "N", "y"],
    "_RefType": ["Cites", "Cites", "Cites", "cites", "ErratumIn"],
    "AccessionNumber": TRIAL_IDS,
    "Agency": ["NIH", " nih", "Trust", "unknown", ""],
    "Country": ["FRANCE", "France ", "Peru", ""],
}


def generate_edge_case_tables():
    rng = random.Random(11)
    return {
        "citations": _generate_citations(rng),
        "baseline_files": _generate_delivery(rng, "base", with_deletions=False),
        "update_files": _add_duplicates(
            rng, _generate_delivery(rng, "update", with_deletions=True)
        ),
        "trial_pages": _generate_trial_pages(rng),
        "id_requests": [
            {"request_id": n % 4, "pmid": rng.choice([7, 7, 1, 2, 3, 999, None])}
            for n in range(40)
        ],
        "heading_tree": _make_heading_tree(),
        "drugs": _make_table(
            "drug brand generic mesh hcpcs drug_type form filter_b filter_d show_b",
            (
                "ASPIRIN",
                "Aspro, , AG-221 ",
                "aspirin,β-blocker",
                "D1",
                "j01, ,007",
                "Old",
                "IV/ oral",
                True,
                False,
            ),
            ("ASPIRIN", None, "", "C1", "J01", " old", "/Oral", False, None),
            ("ASPIRIN", None, "", "C1", "J01", " old", "/Oral", False, None),
            ("aspirin", "aspro", None, "D1", "007", " ", None, None, None, True),
            ("C++", "heart attack", "a.b", "C2", ","),
            (" ", None, None, None),
        ),
        "search_terms": _make_table(
            "list_name term",
            *(
                ("drug", term)
                for term in [
                    "ASPIRIN",
                    " aspirin",
                    "AG-221",
                    "c++",
                    "β-blocker",
                    "heart",
                    "",
                    None,
                ]
            ),
            *(
                ("disease", term)
                for term in [
                    "STROKE",
                    "Heart Attack",
                    "MÉNIÈRE",
                    "aspirin",
                    "unheard of",
                ]
            ),
            ("procedure", None),
        ),
        "saved_searches": _make_saved_searches(),
        "query_texts": _make_table(
            "query_id text reldate",
            (1, "aspirin OR 0001:9999[pdat]"),
            (2, "stroke[mh] NOT heart[ti]", 1000),
            (3, "unheard"),
            (4, "heart[tiab]"),
            (5, None),
        ),
    }


def _make_table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _generate_leaf_value(rng, path):
    return rng.choice(
        next(
            (values for suffix, values in LEAF_VALUES.items() if path.endswith(suffix)),
            TEXTS,
        )
    )


def _generate_nested_value(rng, data_type, path):
    if path and rng.random() < (
        0.5 if path.endswith(("ArticleDate", "PubDate.Year", "Identifier")) else 0.08
    ):
        return None
    if isinstance(data_type, StructType):
        return {
            field.name.lower(): _generate_nested_value(
                rng, field.dataType, f"{path}.{field.name}"
            )
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [
            _generate_nested_value(rng, data_type.elementType, path)
            for _ in range(rng.randrange(5))
        ]
    return _generate_leaf_value(rng, path)


def _generate_citations(rng):
    records = _add_duplicates(
        rng,
        [
            to_archive_row(_generate_nested_value(rng, RECORD_SCHEMA, ""))
            for _ in range(240)
        ],
    )
    # Skew the data: a third of the records share one PMID.
    return [
        record
        | {
            "record_id": index * 300,
            "file_no": index // 20,
            "pmid": rng.randrange(200) if index % 3 else 7,
        }
        for index, record in enumerate(records)
    ]


def _generate_element(rng, name, data_type, path):
    if isinstance(data_type, ArrayType):
        return "".join(
            _generate_element(rng, name, data_type.elementType, path)
            for _ in range(rng.randrange(4))
        )
    if path and rng.random() < (
        0.5 if path.endswith(("ArticleDate", "PubDate.Year")) else 0.08
    ):
        return rng.choice(["", f"<{name}/>", f"<{name}>\n </{name}>"])
    if not isinstance(data_type, StructType):
        return f"<{name}>{_generate_element_text(rng, data_type, path)}</{name}>"
    attributes, content = "", ""
    for field in data_type:
        field_path = f"{path}.{field.name}"
        if field.name == "_VALUE":
            content += _generate_element_text(rng, field.dataType, field_path)
        elif not field.name.startswith("_"):
            content += _generate_element(
                rng, field.name, field.dataType, field_path
            ) + rng.choice(["", "\n"])
        elif rng.random() < 0.9:
            attributes += f" {field.name[1:]}={quoteattr(_generate_leaf_text(rng, field.dataType, field_path))}"
    if "_VALUE" not in data_type.names and rng.random() < 0.05:
        content += '<Note Kind="1"><PMID>5</PMID><Year>1</Year></Note>' * rng.randint(
            1, 2
        )
    return f"<{name}{attributes}>{content}</{name}>"


def _generate_leaf_text(rng, data_type, path):
    value = _generate_leaf_value(rng, path)
    if isinstance(data_type, LongType) and rng.random() < 0.15:
        return rng.choice(["19xx", "1.5", "9" * 20, "", f" 0{value}\n"])
    return str(value)


def _generate_element_text(rng, data_type, path):
    text = _generate_leaf_text(rng, data_type, path)
    ascii_text = escape(text).encode("ascii", "xmlcharrefreplace").decode()
    return rng.choice([escape(text), ascii_text, f"<![CDATA[{text}]]>"])


def _generate_record_xml(rng):
    text = _generate_element(rng, "MedlineCitation", RECORD_SCHEMA, "")
    if rng.random() < 0.1:
        malformed_xml = rng.choice(
            [
                "<Note>R & D</Note>",
                "<Note>",
                "<Note>&nbsp;</Note>",
                "<Note a=1/>",
                "<a><b></a></b>",
            ]
        )
        return text.replace("</MedlineCitation>", f"{malformed_xml}</MedlineCitation>")
    return text * rng.choice([1, 1, 1, 2])


def _generate_deletion_notice(rng):
    pmid_xml = _generate_element(
        rng, "PMID", ArrayType(RECORD_SCHEMA["PMID"].dataType), ".PMID"
    )
    return f"<DeleteCitation>{pmid_xml * rng.randint(1, 2)}{rng.choice(['', '', '', '&'])}</DeleteCitation>"


def _generate_delivery(rng, file_prefix, with_deletions):
    def generate_document(num_records):
        body = "\n".join(_generate_record_xml(rng) for _ in range(num_records))
        body += _generate_deletion_notice(rng) if with_deletions else ""
        doctype = '<!DOCTYPE MedlineCitationSet SYSTEM "https://dtd.example/set.dtd">'
        return f'<?xml version="1.0"?>\n{doctype}\n<MedlineCitationSet>{body}</MedlineCitationSet>\n'

    contents = [
        generate_document(num_records) for num_records in (70, 8, 8, 8, 8, 8, 1, 0)
    ]
    contents += [
        generate_document(6)[:-400],
        generate_document(3).removesuffix("</MedlineCitationSet>\n"),
    ]
    contents += [None, "", "<h1>Bad gateway</h1>"]
    return [
        {
            "file_no": file_no,
            "file_name": f"{file_prefix}{file_no:04}.xml" + ".gz" * (file_no % 2),
            "published_at": START + datetime.timedelta(hours=9 * file_no),
            "content": content,
        }
        for file_no, content in enumerate(contents, start=1)
    ]


def _generate_trial_entry(rng):
    dates = [
        "2015-03-01",
        "2015-12-31",
        "2016-02-29",
        "2017-07-04",
        "2015-02-30",
        "2015-03",
        "03/01/2015",
        None,
    ]
    intervention_names = [
        "Aspro 100 mg",
        "ASPIRIN",
        "nonaspirin",
        "(ag-221)",
        "C++",
        "axb",
        None,
    ]
    entry = {
        "nct_id": rng.choice(
            [
                *TRIAL_IDS,
                f"NCT{rng.randrange(7, 60)}",
                f"NCT{rng.randrange(7, 60)}",
                None,
            ]
        ),
        "brief_title": rng.choice(TEXTS),
        "brief_summary": rng.choice([*TEXTS, None]),
        "start_date": rng.choice(dates),
        "completion_date": rng.choice(dates),
        "overall_status": rng.choice(
            ["Recruiting", " recruiting", "Completed", "Withdrawn", "", None]
        ),
        "interventions": [
            {"intervention_name": rng.choice(intervention_names)}
            for _ in range(rng.randrange(4))
        ]
        + [{}] * rng.randrange(2),
        "sponsor": {"nct_id": "NCT0"},
    }
    return (
        {key: value for key, value in entry.items() if rng.random() < 0.9}
        if rng.random() < 0.95
        else None
    )


def _generate_trial_pages(rng):
    bodies = [
        json.dumps(
            {"trials": [_generate_trial_entry(rng) for _ in range(rng.randrange(15))]}
        )
        for _ in range(30)
    ]
    bodies += [
        None,
        "",
        bodies[0][:-2],
        bodies[1] + "x",
        '{"error": 503}',
        '{"trials": {}}',
        '[{"trials": []}]',
    ]
    pages = [
        {
            "page_id": page_id,
            "crawl_id": rng.randrange(6),
            "page_from": rng.choice([0, 0, 50, 50, 100, 150, 175, 300]),
            "fetched_at": START + datetime.timedelta(hours=rng.randrange(12)),
            "body": body,
        }
        for page_id, body in enumerate(bodies)
    ]
    pages.append(
        {
            "page_id": 98,
            "crawl_id": 8,
            "page_from": 100,
            "fetched_at": START,
            "body": None,
        }
    )
    pages.append(
        {
            "page_id": 99,
            "crawl_id": 9,
            "page_from": 0,
            "fetched_at": START,
            "body": '{"trials": []}',
        }
    )
    return pages


def _make_heading_tree():
    chain = [(f"D{level}", f"Level {level}", f"D{level - 1}") for level in range(6, 19)]
    return _make_table(
        "heading_ui heading_name parent_ui",
        ("D1", "Aspirin", None),
        ("D1", "Aspirin", "GHOST"),
        ("D2", "Stroke", "D4"),
        ("D3", " Heart Attack", "D2"),
        ("D3", " Heart Attack", "D2"),
        ("D4", "Infarct", "D3"),
        ("D4", "Infarct", "D1"),
        ("D5", "Level 5", "D4"),
        ("D5", "Level 5", "D5"),
        *chain,
    )


def _make_saved_searches():
    searches = [
        (["ASPIRIN"], "0001", "2018"),
        (["aspirin", " Aspirin", None, "stroke"], "2014/02/01", "2017/12/23"),
        (["stroke", "unheard of"], "2013", "2018/01/01"),
        (["ménière"], "2017", "2013"),
        (["aspirin"], "2015/02/30", "2018"),
        (["aspirin"], "2013-01-01", "2018"),
        (["aspirin"], "2013", "2018\n"),
        (["aspirin"], "2013/1/1", None),
        ([" ", None], "soon", "2018"),
        ([], "2013", "2018"),
        (None, "2013", "2018"),
    ]
    return _make_table(
        "search_id terms start_date end_date",
        *((search_id, *search) for search_id, search in enumerate(searches)),
    )
