"""DataFrame operators that stay parallel when data is skewed towards one language or page."""
