"""Column -> Column building blocks; all run inside the JVM (no Python UDFs)."""

# Note for array columns computed by expensive expressions: Spark infers a
# ``size(arr) > 0`` filter for a plain ``explode`` and pushes it below the
# projection, evaluating the expression again. The jobs explode such arrays
# with ``explode_outer``/``posexplode_outer`` and filter the null row instead.
