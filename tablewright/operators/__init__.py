"""DataFrame transformations. Each takes the DataFrame first, so they chain with ``df.transform``.

All operators follow three conventions:

- Row order is always specified with ``order_by`` and never inferred from the physical layout.
- Null is the only missing value; ``cleaning.mask_non_finite`` converts NaN and infinities to null.
- Any key may be heavily skewed, so no operator collects a whole group into a single task.
"""
