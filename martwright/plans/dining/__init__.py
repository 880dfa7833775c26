"""Restaurant visits: normalise a flat extract into nine tables, then maintain and report on them."""
