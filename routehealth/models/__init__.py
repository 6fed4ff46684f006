"""Models fitted to telemetry, traces and modem polls."""

# Effectively disables MLlib's iteration limit, so only the convergence tolerance ends a fit.
UNBOUNDED_MAX_ITER = 2**31 - 1
