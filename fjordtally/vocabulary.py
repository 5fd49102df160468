"""Default labels from the published reports, used when no domain table is provided."""

from collections.abc import Iterator, Sequence

from fjordtally.schema import PLAN_AREA, ZONE, Release

# County codes, which form the first two digits of a municipality number.
COUNTY_NUMBERS = "03 11 15 18 31 32 33 34 39 40 42 46 50 55 56".split()
# Municipalities are numerous and change often, so their list is a parameter. Without one, a label
# must be a Norwegian name and a number with a valid county code; only Svalbard has no number.
MUNICIPALITY_PATTERN = (
    r"\A(Svalbard|[A-ZÆØÅ][a-zæøå]+((-| | og )[A-ZÆØÅ][a-zæøå]+)*"
    rf" \(({'|'.join(COUNTY_NUMBERS)})[0-9][0-9]\))\z"
)

# Allowed labels per column for the legacy release, in sort order.
LEGACY_LABELS = {
    "gt_group": (
        "Unknown",
        "gt1, 0-399",
        "gt2, 400-999",
        "gt3, 1000-2999",
        "gt4, 3000-4999",
        "gt5, 5000-9999",
        "gt6, 10000-24999",
        "gt7, 25000-49999",
        "gt8, 50000-99999",
        "gt9, >=100 000",
    ),
    "vessel_type": (
        "Andre aktiviteter",
        "Andre offshorefartøy",
        "Andre servicefartøy",
        "Container/RoRo",
        "Cruise",
        "Fiskefartøy",
        "Gasstankskip",
        "Havbruk",
        "Kjemikalie-/produkttanker",
        "Offshore",
        "Oljetanker",
        "Passasjer",
        "Stykkgods",
        "Tørrbulk",
    ),
    "phase": (
        "Anchor",
        "Aquacultur",
        "Cruise",
        "Dynamic positioning offshore",
        "Electric shore power",
        "Maneuver",
        "Node (berth)",
    ),
    "voyage_type": (
        "Berthed",
        "Domestic",
        "International in",
        "International out",
        "Transitt",
    ),
    ZONE: (
        "Fiskerisonen ved Jan Mayen",
        "Fiskevernsonen ved Svalbard",
        "Norges økonomiske sone",
        "Territorialområde",
    ),
    PLAN_AREA: (
        "Barentshavet-Lofoten",
        "Kystområde Barentshavet",
        "Kystområde Nordsjøen",
        "Kystområde Norskehavet",
        "Nordsjøen-Skagerrak",
        "Norskehavet",
    ),
    "county_name": (
        "Agder",
        "Akershus",
        "Buskerud",
        "Finnmark",
        "Innlandet",
        "Møre og Romsdal",
        "Nordland",
        "Oslo",
        "Rogaland",
        "Svalbard",
        "Telemark",
        "Troms",
        "Trøndelag",
        "Vestfold",
        "Vestland",
        "Østfold",
    ),
    "municipality_voyage_type": (
        "Berthed",
        "Departure or destination",
        "Local",
        "Transit",
    ),
    "version": ("v1.5.0",),
}

# Labels that the current release appends to those above.
ADDED_LABELS = {
    "phase": ("Fishing",),
    "voyage_type": ("NCS_Facility_Proximate",),
    "version": ("v1.6.0", "v1.7.0"),
}


def generate_domain_rows(
    municipalities: Sequence[str] = (),
) -> Iterator[tuple[str, str, int, str]]:
    """Yield ``(release, column, rank, label)`` rows for a domain table."""
    for release in Release:
        added_labels = ADDED_LABELS if release is Release.CURRENT else {}
        for column, labels in {
            **LEGACY_LABELS,
            "municipality_name": municipalities,
        }.items():
            for rank, label in enumerate(
                dict.fromkeys([*labels, *added_labels.get(column, ())])
            ):
                yield release.value, column, rank, label
