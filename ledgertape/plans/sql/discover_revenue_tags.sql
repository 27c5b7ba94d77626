SELECT cik, tag FROM (${document_tags}) WHERE taxonomy = 'us-gaap' AND contains(tag, 'Revenue')
