'([1-9]\d{3}|\d[1-9]\d\d|\d\d[1-9]\d|\d{3}[1-9])-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'
