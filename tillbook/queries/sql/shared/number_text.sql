' *[+-]?(\d+\.?\d*|\.\d+) *'
