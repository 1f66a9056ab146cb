"""A synthetic export small enough to verify by hand, with its expected output records."""

from collections import Counter
from pathlib import Path

from partyloom.schema import INPUT_COLUMNS

_USED_LOOKUP_HEADERS = "GROUP_NOABC,ACCT_NOABC,GROUP_NMABC,CURR_CDABC,MKT_SEGMNTABC,BOCABC,BILL_STABC,RATING_STABC"
_OTHER_LOOKUP_HEADERS = ",".join(
    header
    for header in INPUT_COLUMNS["group_lookup"]
    if header.upper() not in _USED_LOOKUP_HEADERS.split(",")
)

FILES = {
    "organizations": """\
CABC,IABC,NAMEABC,CORPORATETAXNABC,LASTUPDATEDATEABC,PARTYTYPEABC,FurtherABC
1,1,Acme,T1,2023-05-01,10,ignored
1,2,Birch,,2023-05-01,99
1,0,Zero,T0,2023-05-01,10
0,x,Junk,TX,2023-05-01,10
2,1,Cedar,T3,2023-05-01,10
1,9,NoRole,T9,2023-05-01,10
1,,NullId,TN,2023-05-01,10
""",
    "party_roles": """\
C_OCPRTY_CONTRACTROLESABC,I_OCPRTY_ContractRolesABC,ROLEABC,C_OCCTRSTB_CONTRACTROLESABC,I_OCCTRSTB_CONTRACTROLESABC
1,1,20,7,1
1,1,20,7,2
1,2,20,7,3
1,2,98,7,4
1,0,20,7,5
0,x,20,7,5
2,1,20,7,6
2,1,20,7,7
2,1,20,7,8
2,1,20,8,1
1,,20,7,1
""",
    "contract_stubs": """\
CABC,IABC,STARTDATEABC,ENDDATEABC,CONTRACTSTATUABC,ReferenceNumbABC
7,1,2020-01-01,2030-01-01,30,G1:A1
7,2,2020-01-02,NULL,30,G1:A9
7,3,2020-01-03,,30,G2
7,4,2020-01-04,"",97,G3:A:B
7,5,2020-01-05,,30,G1:A2
7,6,2020-01-06,,30,G4:A1
7,7,2020-01-07,,30,G9:A1
7,8,2020-01-08,,30,
""",
    "domain_codes": """\
NAMEABC,IABC
Employer,10
Holder,20
InForce,30
""",
    "contacts": """\
C_OCPRTY_POINTSOFCONTAABC,I_OCPRTY_POINTSOFCONTAABC,CONTACTNAMEABC,EFFECTIVEFROMABC,EFFECTIVETOABC
1,1,Ann,NULL,NULL
1,1,Bob,NULL,2001-01-01
1,1,C|y,2020-01-01,NULL
1,1,Di,2099-01-01,NULL
1,2,Zed,NULL,NULL
1,2,amy,NULL,NULL
0,x,Eve,NULL,NULL
,1,Fay,NULL,NULL
2,1,Gus,,
1,0,Hal,2024-01-15 12:00:00,2024-01-15 12:00:00
1,0,Ivy,junk,NULL
""",
    "group_lookup": f"""\
{_USED_LOOKUP_HEADERS},{_OTHER_LOOKUP_HEADERS}
" G1 "," A1",One,"East ",Large,B1,NY,NJ
G1,A2,One,West,Small,B1,CA,OR
G2," ",Two,Nowhere,Mid,B2,TX,OK
G3,A:B,Three,Twin,Mid,B3,WA,ID
G4,A1,,East,Large,B4,MA,CT
""",
    "master_orgs": """\
ORG_NMABC,ORG_STUSABC,ORG_SEQ_IDABC
" East",ACTIVE,1
West,active,2
Twin,ACTIVE,3
Twin,ACTIVE,4
Twin,INACTIVE,5
""",
}

CLASSIC_RECORDS = Counter(
    {
        # Exact match on trimmed lookup keys. Bob's validity window has expired, which the classic rule ignores.
        "1~1|G1|One|A1|Acme|Employer|Holder|InForce|T1|2020-01-01|2030-01-01|Bob|Large|B1|NY|NJ": 1,
        # An unmatched account produces one unenriched record per lookup row of G1.
        "1~1|G1|A9|Acme|Employer|Holder|InForce|T1|2020-01-02|NULL|Bob": 2,
        # A reference without a colon has an empty account, which matches a blank one. In byte order, amy > Zed.
        "1~2|G2|Two||Birch|Holder|InForce|2020-01-03|amy|Mid|B2|TX|OK": 1,
        # Two active units share a name, so the join duplicates the row. Unknown codes have no label.
        "1~2|G3|Three|A:B|Birch|2020-01-04|amy|Mid|B3|WA|ID": 2,
        # The IDs 0 and x produce a null party key.
        "G1|One|A2|Zero|Employer|Holder|InForce|T0|2020-01-05|Small|B1|CA|OR": 1,
        "G1|One|A2|Junk|Employer|Holder|InForce|TX|2020-01-05|Small|B1|CA|OR": 1,
        # A null group name makes the row a reject that keeps its other attributes. Unmatched group G9 is dropped.
        "2~1|G4|A1|Cedar|Employer|Holder|InForce|T3|2020-01-06|Large|B4|MA|CT": 1,
    }
)

CORRECTED_RECORDS = Counter(
    {
        r"1~1|G1|One|A1|Acme|Employer|Holder|InForce|T1|2020-01-01|2030-01-01|C\|y|Large|B1|NY|NJ||": 1,
        r"1~1|G1|One|A9|Acme|Employer|Holder|InForce|T1|2020-01-02|NULL|C\|y|Large|B1|NY|NJ||": 1,
        "1~2|G2|Two||Birch||Holder|InForce||2020-01-03||amy|Mid|B2|TX|OK||": 1,
        "1~2|G3|Three|A:B|Birch|||||2020-01-04||amy|Mid|B3|WA|ID||": 2,
        "|G1|One|A2|Zero|Employer|Holder|InForce|T0|2020-01-05||Hal|Small|B1|CA|OR||": 1,
        "|G1|One|A2|Junk|Employer|Holder|InForce|TX|2020-01-05|||Small|B1|CA|OR||": 1,
    }
)


def write_example(base_dir: Path, **overrides: str) -> tuple[str, str]:
    """Write the example files, applying any content ``overrides``, and return the input base and manifest paths."""
    for name, text in {**FILES, **overrides}.items():
        (base_dir / name).mkdir(parents=True)
        (base_dir / name / "export.csv").write_text(text, encoding="utf-8")
    manifest = base_dir / "manifest.txt"
    manifest.write_text("".join(f"{line}\n" for line in [*FILES, "a/further/line"]))
    return str(base_dir), str(manifest)
