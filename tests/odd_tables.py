"""Small input tables of edge-case rows. All names, phone numbers, addresses and malformed strings are synthetic."""

import itertools
import random
from decimal import Decimal

from tests.support import day, moment

DATES = [
    *(
        "2023-02-01",
        "2023/2/1",
        "2023-02-01 10:00",
        "2023-2-28T00",
        "2023-03-15",
        "2023-03-16",
        "2023-01-31",
    ),
    *(
        "2022-08-31",
        "2022-09-01",
        "2023-05-31",
        "2023-06-01",
        "2023-06-02",
        "2024-02-29",
        "1969-12-31",
    ),
    *("2023-02-30", "2023-02/01", " 2023-02-01", "01.02.2023", "2023", "", None),
]
NUMERIC_STRINGS = [
    *(
        "0",
        "7",
        "007",
        "+5",
        "-2.7",
        "−7,2",
        "2,5",
        "3,5",
        ".5",
        "5.",
        "1.2e+03",
        " 12 ",
        "\t3\n",
        "1\xa0234",
        "1 234",
    ),
    *(
        "1,234.5",
        "1\xa0200 ₽",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1e999",
        "12d",
        "0x1F",
        "NaN",
        "Infinity",
    ),
    *("--", "٣", " ", "", None),
]
PHONES = [
    "+7 (500) 000-00-01",
    "85000000001",
    "5000000002",
    "500.000.0003",
    "12-34",
    "скрыт",
    "()",
    "",
    None,
]
# Includes times in Berlin's DST gap and overlap, and on both sides of the jobs' cutoff dates.
TIMESTAMPS = [
    moment(text)
    for text in (
        *(
            "2022-08-31 23:59:59.999999",
            "2022-09-06 23:00",
            "2022-10-30 00:30",
            "2022-10-30 02:30",
            "2022-12-01",
        ),
        *(
            "2022-12-31 23:59:59",
            "2023-01-01",
            "2023-01-02",
            "2023-03-01",
            "2023-03-26 02:30",
            "2023-05-31 12:00",
        ),
    )
]
CHANNELS = ["search / cpc", "Search / Cpc", "search / cpc ", "", None]
PAYLOADS = [
    '{"id":1,"created":"2023/1/2","name":" Аня ","phone":"+7 (500) 000-00-01","email":null,"consent":true,"utm":{}}',
    '{"utm":{"z":1,"a":[null,"🏠"]},"consent":false,"email":"","phone":5000000002,"name":"x","created":1,"id":2}',
    '{"id":3,"phone":"1","phone":"85000000001","Phone":"2","lead_id":"x","a.b c`":1.5,"":0}',
    '{"id":4,"phone":null,"phone_number":"5000000002","full_name":"\\u0410\\n","created_time":"2023-01-02T10:00"}',
    '{"id":5,"phone":0.5000000002,"name":{"first":"x"},"tags":["a"],"area":7,"never":null}',
    '{"id":6,"phone":"0.5000000002","area":12345678.5,"tags":[],"consent":null}',
    *("{}", '[{"id":1}]', '{"id":1', '{"id":1} x', "{'id':1}", "null", "7", "", None),
]
DRIVE_BODIES = [
    "\ufeffОтчёт\r\n Расход ;Дата;Дата;Прочее\r\n\r\n1 200,5;2023/2/1;x\r\n1;2023-02-01;;;wide\r\nИтого;\r\n",
    'Дата;Площадка;Показы;Расход\n2023-03-01; "Щит ;1\xa0000;2,5\n2023-03-01\n2023-03-01\nДата;Площадка',
    *(
        "a,b|c|d\n \n\ne\rf|",
        "a\tb,c\n",
        "Датами;x\n2023-01-01;1",
        "\ufeff",
        "\n\n",
        "",
        None,
    ),
]
SERVER_BODIES = [
    '\ufeffreport_day;channel;channel;paid;remark\r\n2023-01-02; a ;b;TRUE;"x;""y""\r\nz"\r\n'
    '2023-1-2;NA;;true;""\r\n1;2',
    "2023-01-02,a,+5,1e3,FALSE,\n2023-02-30,b,2147483648,1.5.1,,NA\n\n2023-01-03,c,2.0,.5,TRUE,x\n",
    *(
        "sessions|revenue\n1|2\n3|4.5\n",
        "remark\tsessions\n",
        "remark\nx\n\ny\n",
        "a,b;c\n1,2;3",
        "1,2\n3,4\n",
    ),
    *("\ufeff", "", None),
]
HEADERS = [
    ["Дата", "Площадка", "Выходы", "Ставка", "Оплачено", "Заметка"],
    [
        " Дата",
        "Площадка ",
        "Выходы",
        "Ставка",
        "Оплачено",
        "x",
        "Выходы",
        "x",
        "Ставка",
        None,
        "",
    ],
    ["Площадка", "Дата", "Выходы", None, "Оплачено"],
    ["Дата"],
    [],
]


def _rows(n_rows, id_column=None, **choices):
    """Generate rows that cover every given value of each column, in deterministically shuffled combinations."""
    rng, columns = random.Random(n_rows), {}
    for name, values in choices.items():
        columns[name] = list(itertools.islice(itertools.cycle(values), n_rows))
        rng.shuffle(columns[name])
    if id_column:
        columns[id_column] = rng.sample(range(-n_rows, 10**12), n_rows - 1) + [
            -n_rows - 1
        ]
    return [dict(zip(columns, values)) for values in zip(*columns.values())]


def _with_duplicates(rows):
    return rows + rows[::3] + rows[:1] * 5


def _make_sheet_rows():
    numbers = [value for value in NUMERIC_STRINGS if value != "\t3\n"]
    records = iter(
        _rows(
            200,
            a=DATES + [None] * 9,
            b=CHANNELS,
            c=numbers,
            d=numbers,
            e=["T", " F ", "yes"],
            width=[0, 2, 3, 5, 5],
        )
    )
    rows = []
    for sheet_id, header in enumerate([*HEADERS, None]):
        for tab_name in ("fact", "plan"):
            tab = {
                "sheet_id": sheet_id,
                "tab_name": tab_name,
                "project_id": sheet_id or None,
            }
            rows += [] if header is None else [{**tab, "row_no": 1, "cells": header}]
            for row_no, record in zip(range(2, 32, 2), records):
                rows.append(
                    {
                        **tab,
                        "row_no": row_no,
                        "cells": list(record.values())[: record["width"]],
                    }
                )
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    project_ids = [1, 1, 1, 2, 99, None]
    chunks = [
        {"n_rows": n_rows, "success": success}
        for n_rows, success in [(1, True), (7, False), (None, None), (0, True)]
    ]
    schedules = _rows(
        24,
        client=["Альфа", "альфа", None],
        object_name=["Дом", None],
        control_day=["Thursday", "MONDAY", "sunday", "Friday ", "Thu", None],
        control_lag=[0, 2, 9, -1, None],
        start_date=[day("2023-01-01"), day("2023-01-04"), None],
        end_date=[day("2023-01-03"), day("2023-02-01"), None],
    )
    rules = [
        ("campaign", 2, "brand"),
        ("campaign", 1, "[0-9]+"),
        ("campaign", 1, "Бренд|4"),
        ("campaign", 0, "("),
    ]
    rules += [
        ("phrase", 5, "квартир[а-я]?"),
        ("phrase", 5, "[0-9]+"),
        ("phrase", 9, "^$"),
        ("other", 1, "."),
    ]
    return {
        "projects": [
            {**schedule, "project_id": project_id}
            for project_id, schedule in enumerate(schedules)
        ],
        "tag_rules": [
            {
                "rule_id": rule_id,
                "rule_set": rule_set,
                "priority": priority,
                "regex": regex,
            }
            for rule_id, (rule_set, priority, regex) in enumerate(rules)
        ],
        "ad_stats": _rows(
            600,
            "row_id",
            project_id=[1, 1, 2],
            campaign_id=[1, 1, 2, 3, None],
            campaign=[
                "brand_42",
                "brand",
                "Бренд/ Ёлка 🏠",
                'a\n"b"\\',
                "～",
                "",
                None,
            ],
            source_medium=CHANNELS,
            device=["mobile", "Mobile", "", None],
            stat_date=DATES,
            impressions=NUMERIC_STRINGS,
            ad_clicks=NUMERIC_STRINGS,
            spend=NUMERIC_STRINGS,
            avg_position=NUMERIC_STRINGS,
            is_active=["T", "true", "False", " TRUE", "1", None],
            loaded_at=[*TIMESTAMPS, moment("1969-12-31 23:59:59.5")],
        ),
        "media_plans": _rows(
            60,
            "plan_id",
            project_id=[1, 1, 2, 3],
            plan_month=[
                *map(
                    day,
                    [
                        "2023-02-01",
                        "2023-02-28",
                        "2022-08-31",
                        "2023-06-30",
                        "2024-02-10",
                    ],
                ),
                None,
            ],
            source_medium=["search / cpc", "", None],
            budget=[2900.0, 2900.0, -2900.0, 0.0, 0.1, None],
            planned_clicks=[58, None],
            note=["заметка " * 5000, "", None],
        ),
        "site_visits": _with_duplicates(
            _rows(
                40,
                visit_id=range(30),
                project_id=project_ids,
                visitor_id=[-1, 10**15, None],
                landing_url=[
                    "/?utm_source=search&utm_medium=cpc&rooms=2e0&utm_content=a=b?c#x",
                    "/?utm_source=a&utm_source=search&utm_medium&utm_medium=cpc&rooms= 2",
                    "/?utm_source=a&utm_source&xutm_medium=b&UTM_CAMPAIGN=c&utm_content=&rooms=1e999",
                    *("/#?utm_source=a", "/?", "utm_source=a", "", None),
                ],
                search_phrase=[
                    "2 квартиры",
                    "до 10 млн",
                    "КВАРТИРА",
                    "дом",
                    " ",
                    "",
                    None,
                ],
                visited_at=TIMESTAMPS,
                received_at=TIMESTAMPS,
                page_views=[0, 3, None],
            )
        ),
        "lead_records": _with_duplicates(
            _rows(
                150,
                "lead_id",
                project_id=project_ids,
                feed=["site", "social", "photo", "Site"],
                received_at=TIMESTAMPS,
                payload=PAYLOADS,
            )
        ),
        "call_log": _with_duplicates(
            _rows(
                70,
                "call_id",
                project_id=project_ids,
                started_at=TIMESTAMPS,
                received_at=TIMESTAMPS,
                phone=PHONES,
                outcome=["answered", "Answered", None],
                talk_seconds=[0, 2**31 - 1, -5, None],
                utm=[
                    {"utm_source": "search", "utm_medium": "cpc"},
                    {"utm_source": "a"},
                    {},
                    None,
                ],
                tags=[["🏠", None, 'a"\n'], ["x"], [], None],
                legs=[[{"desk": "a", "talk_seconds": 1}, {}, None], [], None],
                note=["нужна двушка", "", None],
                is_target=[True, False, None],
            )
        ),
        "crm_deals": _rows(
            90,
            "change_id",
            deal_id=[*range(-2, 40), *[7] * 20],
            project_id=project_ids,
            changed_at=TIMESTAMPS,
            extracted_on=[
                *map(
                    day,
                    [
                        "2022-09-30",
                        "2023-02-28",
                        "2023-03-01",
                        "2023-03-31",
                        "2023-04-01",
                    ],
                )
            ],
            phone=PHONES + [None] * 20,
            email=[
                " A@x.example",
                "a@x.example",
                "Ж@x.example",
                "ж@x.example",
                "none",
                "",
                *[None] * 20,
            ],
            stage=["new", "won", "Won", "", None, None],
            priority=["low", "high", " mid", None],
            amount=[
                Decimal("999999999999.99"),
                Decimal("-0.01"),
                Decimal("0.00"),
                None,
                None,
            ],
        ),
        "drive_files": _rows(
            120,
            "file_id",
            project_id=[*range(50), None, None, None],
            file_name=[
                "spend_1.csv",
                "SPEND_1.CSV",
                "_spend_../a:b.txt",
                "spend_" + "я" * 300,
                "spend_.csv.gz",
                "a.txt",
            ],
            mime_type=["text/csv", "text/csv", "text/plain", "text/CSV"],
            modified_at=TIMESTAMPS[:2],
            meta=[
                {"size_bytes": 1, "owners": [{"display_name": "Аня"}]},
                {"owners": [None]},
                {"owners": []},
                None,
            ],
            body=DRIVE_BODIES,
        ),
        "server_files": _rows(
            30,
            "export_id",
            project_id=[1, 2],
            url=[
                "https://a.example/x.csv",
                "https://a.example/x?y=%20",
                "https://a.example/",
                "a/..",
                "я" * 300,
            ],
            published_at=TIMESTAMPS,
            body=SERVER_BODIES,
        ),
        "sheet_rows": _make_sheet_rows(),
        "job_runs": _rows(
            33,
            "run_id",
            project_id=project_ids,
            script=["weekly_report", "weekly_report", "Weekly_report"],
            started_at=[*TIMESTAMPS, moment("2023-03-17"), moment("2023-02-02")],
            args=[
                [
                    "a=1",
                    "a=TRUE",
                    "A=007",
                    "b",
                    None,
                    "=x",
                    "c=",
                    "d=x=y",
                    "e= 1e2 ",
                    "f=true",
                    "g=NaN",
                ],
                [],
                None,
            ],
            chunks=[
                chunks[:2],
                chunks + [None],
                chunks[2:],
                chunks[:1] + chunks[1:2] * 15,
                [],
                None,
            ],
        ),
    }
