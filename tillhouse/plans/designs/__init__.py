"""Seven warehouse designs for the same feed. Each module defines a cleaning policy, star schema and aggregates."""

from tillhouse.plans.designs import (
    clamp,
    flag,
    keyed,
    lenient,
    nullify,
    standard,
    strict,
)

DESIGNS = {
    module.DESIGN.name: module.DESIGN
    for module in (standard, nullify, clamp, lenient, strict, flag, keyed)
}
