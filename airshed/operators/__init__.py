"""DataFrame transformations: cleaning, merging, features, outlooks and reports."""
