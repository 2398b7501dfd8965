-- Text that counts as a number.
SELECT ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
