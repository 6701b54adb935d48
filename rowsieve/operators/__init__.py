"""DataFrame-to-DataFrame transformations, independent of any specific dataset or path."""
