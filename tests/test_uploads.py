import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)

# Made-up uploads, one per CSV rule being exercised.
UPLOADS = [
    (1, "people.csv", b"id,name,age,score,active,joined\n1,Ann,34,88.5,True,2024-01-05\n2,Bob,,92.0,False,2024-02-11\n"
     b"3,NA,29,,True,2024-03-20\n2,Bob,,92,False,2024-02-11\n2,Bob,N/A,92.00,FALSE,2024-02-11\n"),
    (2, "quoted.csv", b'id,t\n1,"a,b"\n2,"say ""hi"""\n3,"l1\nl2"\n'),
    (3, "names.csv", b"a,a,,A,x.y\n1,2,3,4,5\n"),
    (4, "short.csv", b"a,b\n1,2\n3\n"),
    (5, "long.csv", b"a,b\n1,2\n3\n4,5,6\n7,8,\n"),
    (6, "first_long.csv", b"a,b\n1,2,3\n"),
    (7, "header_only.csv", b"a,b\n"),
    (8, "empty.csv", b""),
    (9, "latin1.csv", b"a\ncaf\xe9\n"),
    (10, "open_quote.csv", b'a,b\n"x,1\n'),
    (11, None, b"\xef\xbb\xbfa,b\r\n1,2\r\n"),
    (1, "people.csv", b"id,name,age,score,active,joined\n1,Ann,34,88.5,True,2024-01-05\n2,Bob,,92.0,False,2024-02-11\n"
     b"3,NA,29,,True,2024-03-20\n2,Bob,,92,False,2024-02-11\n2,Bob,N/A,92.00,FALSE,2024-02-11\n"),
]
SCHEMA = "file_id long, received_at timestamp, filename string, content_type string, client_id string, content binary"


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(i, T0 + dt.timedelta(hours=i), name, "text/csv", "s-1", content) for i, name, content in UPLOADS]
    return spark.createDataFrame(rows, SCHEMA)


def test_profile_export_files_add_up(spark, small):
    from tablescope.plans.export import profile_export
    from tablescope.plans.files import profile_export_files

    parts = profile_export_files(spark, small).collect()
    assert all(r["success"] for r in parts)
    assert sum(r["profile"]["dataset"]["rows"] for r in parts) == profile_export(spark, small).first()["rows"]
