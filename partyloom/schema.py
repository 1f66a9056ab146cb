"""Input schemas, join keys and the party record schema."""

ORG_KEY = ("org_class", "org_id")
CONTRACT_KEY = ("contract_class", "contract_id")
ACCOUNT_KEY = ("group_no", "account_no")

# The seven inputs in manifest order. Each maps its required headers to canonical column names.
INPUT_COLUMNS = {
    "organizations": {
        "cabc": "org_class",
        "iabc": "org_id",
        "nameabc": "org_name",
        "corporatetaxnabc": "tax_id",
        "lastupdatedateabc": "last_update",
        "partytypeabc": "type_code",
    },
    "party_roles": {
        "c_ocprty_contractrolesabc": "org_class",
        "i_ocprty_contractrolesabc": "org_id",
        "roleabc": "role_code",
        "c_occtrstb_contractrolesabc": "contract_class",
        "i_occtrstb_contractrolesabc": "contract_id",
    },
    "contract_stubs": {
        "cabc": "contract_class",
        "iabc": "contract_id",
        "startdateabc": "start_date",
        "enddateabc": "end_date",
        "contractstatuabc": "status_code",
        "referencenumbabc": "reference_no",
    },
    "domain_codes": {
        "iabc": "code",
        "nameabc": "label",
    },
    "contacts": {
        "c_ocprty_pointsofcontaabc": "org_class",
        "i_ocprty_pointsofcontaabc": "org_id",
        "contactnameabc": "contact_name",
        "effectivefromabc": "effective_from",
        "effectivetoabc": "effective_to",
    },
    "group_lookup": {
        "group_noabc": "group_no",
        "acct_noabc": "account_no",
        "group_nmabc": "group_name",
        "curr_cdabc": "unit_name",
        "mkt_segmntabc": "market_segment",
        "situs_stabc": "situs_state",
        "bocabc": "benefit_office",
        "acct_mgrabc": "account_manager",
        "acct_exec_nmabc": "account_executive",
        "sales_cdabc": "sales_office",
        "rating_stabc": "rating_state",
        "bill_stabc": "bill_state",
        "no_of_lvsabc": "covered_lives",
        "srcabc": "source_system",
        "prty_fed_idabc": "sponsor_tax_id",
        "prty_sic_cdabc": "industry_code",
        "prty_sic_cd_descabc": "industry_name",
        "prty_sls_cdabc": "seller_code",
        "prty_sls_rep_nmabc": "seller_name",
    },
    "master_orgs": {
        "org_nmabc": "unit_name",
        "org_stusabc": "unit_status",
        "org_seq_idabc": "unit_sequence",
    },
}
INPUT_NAMES = tuple(INPUT_COLUMNS)
# The suffix shared by all required headers.
HEADER_SUFFIX = "abc"

# Columns of the party record, in output order.
PARTY_COLUMNS = (
    "party_key",
    "group_no",
    "group_name",
    "account_no",
    "account_name",
    "party_type",
    "party_role",
    "status",
    "tax_id",
    "start_date",
    "end_date",
    "contact_name",
    "market_segment",
    "benefit_office",
    "bill_state",
    "rating_state",
    "cont_name",
    "erisa_indicator",
)
# Columns of the party record that come from the group lookup.
LOOKUP_ATTRIBUTES = (
    "group_name",
    "market_segment",
    "benefit_office",
    "bill_state",
    "rating_state",
)
# Columns that downstream consumers expect but no input populates.
RESERVED_COLUMNS = ("cont_name", "erisa_indicator")

# Code list labels used in business logic.
POLICYHOLDER = "Policyholder"
AFFILIATE = "Affiliate"
BROKER = "Broker"
IN_FORCE = "In Force"
