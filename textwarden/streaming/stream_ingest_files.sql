SELECT * FROM file_documents
