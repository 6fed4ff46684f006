"""Home gateway settings and helpers for routes represented as arrays of IP addresses."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from routehealth.functions.text import split_pipe_fields
from routehealth.schemas import LOCATION_FIELDS

# The home gateway's address in traces, and its alias in routes and telemetry.
HOME_ADDRESS = "192.168.0.1"
HOME_NAME = "localhost"

# Default location fields for the home gateway, since a private address cannot be geolocated.
HOME_LOCATION = (
    "Velmoria",
    "HV",
    "Harvenby",
    "-41.25",
    "33.75",
    "Ombrel Net",
    "Ombrel Net",
)


@dataclass(frozen=True)
class HomeGateway:
    """The gateway from which traces start."""

    address: str = HOME_ADDRESS
    location: tuple[str, ...] = HOME_LOCATION

    def __post_init__(self) -> None:
        if len(self.location) != len(LOCATION_FIELDS):
            raise ValueError(
                f"a home location has the fields {', '.join(LOCATION_FIELDS)}"
            )


def alias_home_gateway(ip: Column, address: str = HOME_ADDRESS) -> Column:
    """Replace the home gateway address with its alias. Matches exactly, never by prefix."""
    return F.when(ip == address, HOME_NAME).otherwise(ip)


def split_hops(topology: Column | str) -> Column:
    """Return the non-empty fields of a route string, in order."""
    return F.array_remove(split_pipe_fields(topology), "")


def hops_to_links(hops: Column) -> Column:
    """Return the distinct links between consecutive hops, excluding self-loops."""
    links = F.transform(
        hops,
        lambda ip, index: F.struct(
            ip.alias("from_ip"), F.get(hops, index + 1).alias("to_ip")
        ),
    )
    return F.array_distinct(
        F.filter(links, lambda link: link["from_ip"] != link["to_ip"])
    )
